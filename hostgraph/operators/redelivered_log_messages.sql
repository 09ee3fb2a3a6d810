-- Records the topic delivered more than once, with the first delivery.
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
)
SELECT time, source, dest, count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM valid_messages GROUP BY time, source, dest HAVING count(*) >= 2
