-- Records stored more than once.
SELECT time, source, dest, any_value(date) AS date, count(*) AS copies FROM conn_archive GROUP BY time, source, dest HAVING count(*) >= 2
