-- Watched keys without traffic in their hour, and whether the name exists at all.
WITH k AS (SELECT DISTINCT (requestTime - (((requestTime) % 3600000) + 3600000) % 3600000) AS w, hostname AS h FROM watch_requests),
a AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, source AS h FROM conn_archive UNION SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, dest AS h FROM conn_archive),
n AS (SELECT source AS h FROM conn_archive UNION SELECT dest AS h FROM conn_archive)
SELECT k.w AS windowStart, k.h AS hostnameRequest, k.h IN (SELECT h FROM n) AS ever_seen
FROM k WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.w = k.w AND a.h = k.h)
