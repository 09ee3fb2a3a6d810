-- Per distinct archive time: UTC hour text and hour start.
SELECT DISTINCT time, strftime(make_timestamp(time * 1000), '%Y-%m-%d-%H') AS hour_text,
       (time - (((time) % 3600000) + 3600000) % 3600000) AS windowStart
FROM conn_archive
