-- The hourly report from spool files.
WITH log_lines AS (
  SELECT path, line_no, line, file_time, text,
         regexp_full_match(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$') AS matched,
         CASE WHEN length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1)) >= 2 AND starts_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1), '"') AND ends_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1), '"') THEN substr(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1), 2, length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1)) - 2) ELSE regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1) END AS f1,
         CASE WHEN length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2)) >= 2 AND starts_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2), '"') AND ends_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2), '"') THEN substr(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2), 2, length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2)) - 2) ELSE regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2) END AS f2,
         CASE WHEN length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3)) >= 2 AND starts_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3), '"') AND ends_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3), '"') THEN substr(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3), 2, length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3)) - 2) ELSE regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3) END AS f3
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM spool_lines
        WHERE starts_with(path, '/spool/logs/in/') AND ends_with(path, '.txt'))
  WHERE text <> ''
),
range_lines AS (
  SELECT path, line_no, line, file_time, text,
         regexp_full_match(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$') AS matched,
         CASE WHEN length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1)) >= 2 AND starts_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1), '"') AND ends_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1), '"') THEN substr(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1), 2, length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1)) - 2) ELSE regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 1) END AS f1,
         CASE WHEN length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2)) >= 2 AND starts_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2), '"') AND ends_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2), '"') THEN substr(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2), 2, length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2)) - 2) ELSE regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 2) END AS f2,
         CASE WHEN length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3)) >= 2 AND starts_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3), '"') AND ends_with(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3), '"') THEN substr(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3), 2, length(regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3)) - 2) ELSE regexp_extract(text, '^("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*) ("[^"]*"|[^ "]*)$', 3) END AS f3
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM spool_lines
        WHERE starts_with(path, '/spool/hostnameByTime/in/') AND ends_with(path, '.txt'))
  WHERE text <> ''
),
watch_lines AS (
  SELECT path, line_no, line, file_time, text,
         regexp_full_match(text, '^("[^"]*"|[^ "]*)$') AS matched,
         CASE WHEN length(regexp_extract(text, '^("[^"]*"|[^ "]*)$', 1)) >= 2 AND starts_with(regexp_extract(text, '^("[^"]*"|[^ "]*)$', 1), '"') AND ends_with(regexp_extract(text, '^("[^"]*"|[^ "]*)$', 1), '"') THEN substr(regexp_extract(text, '^("[^"]*"|[^ "]*)$', 1), 2, length(regexp_extract(text, '^("[^"]*"|[^ "]*)$', 1)) - 2) ELSE regexp_extract(text, '^("[^"]*"|[^ "]*)$', 1) END AS f1
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM spool_lines
        WHERE starts_with(path, '/spool/hostnameAggByHour/in/') AND ends_with(path, '.txt'))
  WHERE text <> ''
),
log_rows AS (SELECT path, line_no, CAST(f1 AS BIGINT) AS time, f2 AS source, f3 AS dest FROM log_lines WHERE matched AND (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL) AND f2 <> '' AND f3 <> ''),
watch_rows AS (SELECT path, line_no, f1 AS hostname, CAST(epoch_us(file_time) // 1000 AS BIGINT) AS requestTime FROM watch_lines WHERE matched AND f1 <> ''),
keys AS (SELECT (requestTime - (((requestTime) % 3600000) + 3600000) % 3600000) AS windowStart, hostname FROM watch_rows),
l AS (SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS w, source, dest FROM log_rows),
k AS (SELECT DISTINCT windowStart AS w, hostname AS h FROM keys),
i AS (SELECT w, dest AS h, list_sort(list(DISTINCT source)) AS peers FROM l GROUP BY w, dest),
o AS (SELECT w, source AS h, list_sort(list(DISTINCT dest)) AS peers FROM l GROUP BY w, source),
c AS (SELECT w, source AS h, count(*) AS n FROM l GROUP BY w, source),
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
