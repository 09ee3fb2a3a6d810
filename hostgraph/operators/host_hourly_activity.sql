-- Per host and hour: rows and distinct peers each way.
WITH x AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, source AS h, 'out' AS d, dest AS p FROM conn_archive
           UNION ALL SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, dest AS h, 'in' AS d, source AS p FROM conn_archive)
SELECT w AS windowStart, h AS host,
       count(*) FILTER (WHERE d = 'out') AS out_count, count(*) FILTER (WHERE d = 'in') AS in_count,
       count(DISTINCT p) FILTER (WHERE d = 'out') AS out_peers, count(DISTINCT p) FILTER (WHERE d = 'in') AS in_peers
FROM x GROUP BY w, h
