-- Per hour, the host in most rows as sender or receiver.
WITH x AS (SELECT time, source AS h FROM conn_archive UNION ALL SELECT time, dest AS h FROM conn_archive),
c AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS windowStart, h AS hostname, count(*) AS count FROM x GROUP BY 1, 2)
SELECT windowStart, hostname, count FROM c QUALIFY row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, hostname) = 1
