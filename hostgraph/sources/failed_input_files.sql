-- Files with at least one bad line.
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
all_lines AS (
  SELECT path, (matched AND (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL) AND f2 <> '' AND f3 <> '') AS good FROM log_lines
  UNION ALL SELECT path, (matched AND (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL) AND (regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL) AND f3 <> '') AS good FROM range_lines
  UNION ALL SELECT path, (matched AND f1 <> '') AS good FROM watch_lines)
SELECT path, count(*) FILTER (WHERE NOT good) AS bad_lines, count(*) FILTER (WHERE good) AS good_lines
FROM all_lines GROUP BY path HAVING count(*) FILTER (WHERE NOT good) > 0
