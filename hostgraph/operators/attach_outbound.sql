-- Watched keys with their hour's outbound peers.
WITH k AS (SELECT DISTINCT (requestTime - (((requestTime) % 3600000) + 3600000) % 3600000) AS w, hostname AS h FROM watch_requests),
o AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, source AS h, list_sort(list(DISTINCT dest)) AS peers FROM conn_archive GROUP BY 1, 2)
SELECT k.w AS windowStart, k.h AS hostnameRequest, coalesce(o.peers, []::VARCHAR[]) AS hostReceived
FROM k LEFT JOIN o ON o.w = k.w AND o.h = k.h
