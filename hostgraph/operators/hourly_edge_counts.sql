-- Weighted hourly edges.
SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS windowStart, source, dest, count(*) AS connections, min(time) AS first_time, max(time) AS last_time FROM conn_archive GROUP BY 1, 2, 3
