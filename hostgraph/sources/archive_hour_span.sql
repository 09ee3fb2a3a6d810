-- Rows and first/last time per archive hour.
SELECT date, count(*) AS row_count, min(time) AS min_time, max(time) AS max_time FROM conn_archive GROUP BY date
