-- The ten busiest senders of each hour.
WITH c AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS windowStart, source AS hostname, count(*) AS count FROM conn_archive GROUP BY 1, 2),
r AS (SELECT windowStart, CAST(row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, hostname) AS INTEGER) AS rank, hostname, count FROM c)
SELECT windowStart, rank, hostname, count FROM r WHERE rank <= 10
