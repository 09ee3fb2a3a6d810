-- The hourly report with the busiest host ranked by connections received.
WITH keys AS (SELECT (requestTime - (((requestTime) % 3600000) + 3600000) % 3600000) AS windowStart, hostname FROM watch_requests),
l AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, source, dest FROM conn_archive),
k AS (SELECT DISTINCT windowStart AS w, hostname AS h FROM keys),
i AS (SELECT w, dest AS h, list_sort(list(DISTINCT source)) AS peers FROM l GROUP BY w, dest),
o AS (SELECT w, source AS h, list_sort(list(DISTINCT dest)) AS peers FROM l GROUP BY w, source),
c AS (SELECT w, dest AS h, count(*) AS n FROM l GROUP BY w, dest),
b AS (SELECT w, h, n FROM c QUALIFY row_number() OVER (PARTITION BY w ORDER BY n DESC, h) = 1)
SELECT k.w AS windowStart, k.h AS hostnameRequest,
       coalesce(i.peers, []::VARCHAR[]) AS hostConnected,
       coalesce(o.peers, []::VARCHAR[]) AS hostReceived,
       CASE WHEN b.h IS NULL THEN {'hostname': 'noHostnameCount', 'count': 0::BIGINT}
            ELSE {'hostname': b.h, 'count': b.n} END AS hostWithMostConnections
FROM k
LEFT JOIN i ON i.w = k.w AND i.h = k.h
LEFT JOIN o ON o.w = k.w AND o.h = k.h
LEFT JOIN b ON b.w = k.w
