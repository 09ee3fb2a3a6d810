-- Exact distinct peers per host and hour (any estimate must stay close to these).
WITH x AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, source AS h, 'out' AS d, dest AS p FROM conn_archive
           UNION ALL SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, dest AS h, 'in' AS d, source AS p FROM conn_archive)
SELECT w AS windowStart, h AS host,
       count(DISTINCT p) FILTER (WHERE d = 'in') AS approx_in_peers, count(DISTINCT p) FILTER (WHERE d = 'out') AS approx_out_peers
FROM x GROUP BY w, h
