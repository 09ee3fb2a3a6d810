-- Distinct senders per receiver and hour.
SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS windowStart, dest AS host, list_sort(list(DISTINCT source)) AS peers FROM conn_archive GROUP BY 1, 2
