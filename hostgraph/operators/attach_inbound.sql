-- Watched keys with their hour's inbound peers.
WITH k AS (SELECT DISTINCT (requestTime - (((requestTime) % 3600000) + 3600000) % 3600000) AS w, hostname AS h FROM watch_requests),
i AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, dest AS h, list_sort(list(DISTINCT source)) AS peers FROM conn_archive GROUP BY 1, 2)
SELECT k.w AS windowStart, k.h AS hostnameRequest, coalesce(i.peers, []::VARCHAR[]) AS hostConnected
FROM k LEFT JOIN i ON i.w = k.w AND i.h = k.h
