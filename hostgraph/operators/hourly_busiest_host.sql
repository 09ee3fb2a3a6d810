-- Per hour, the sender with most rows (ties to the smallest name).
WITH c AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS windowStart, source AS hostname, count(*) AS count FROM conn_archive GROUP BY 1, 2)
SELECT windowStart, hostname, count FROM c QUALIFY row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, hostname) = 1
