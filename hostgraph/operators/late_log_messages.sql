-- Messages arriving after their hour closed plus five minutes of grace.
WITH valid_messages AS (
  SELECT "partition", "offset", "timestamp",
         CAST(json_extract_string(value, '$.time') AS BIGINT) AS time,
         json_extract_string(value, '$.source') AS source,
         json_extract_string(value, '$.dest') AS dest
  FROM log_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.source') = 'VARCHAR' AND json_type(value, '$.dest') = 'VARCHAR'
    AND (json_type(value, '$.time') = 'BIGINT'
         OR (json_type(value, '$.time') = 'UBIGINT'
             AND TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) IS NOT NULL))
),
s AS (SELECT "partition", "offset", time,
             max(time) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
      FROM valid_messages)
SELECT "partition", "offset", time, (time - (((time) % 3600000) + 3600000) % 3600000) AS windowStart, st - ((time - (((time) % 3600000) + 3600000) % 3600000) + 3600000) AS lateness
FROM s WHERE st >= (time - (((time) % 3600000) + 3600000) % 3600000) + 3600000 + 300000
