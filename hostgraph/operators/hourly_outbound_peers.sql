-- Distinct receivers per sender and hour.
SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS windowStart, source AS host, list_sort(list(DISTINCT dest)) AS peers FROM conn_archive GROUP BY 1, 2
