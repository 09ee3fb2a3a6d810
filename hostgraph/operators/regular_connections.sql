WITH times AS (SELECT DISTINCT source, dest, time FROM conn_archive),
gaps AS (SELECT source, dest, time - lag(time) OVER (PARTITION BY source, dest ORDER BY time) AS gap FROM times),
typical AS (
  SELECT source, dest, count(*) + 1 AS connections, quantile_disc(gap, 0.5) AS typicalGap
  FROM gaps WHERE gap IS NOT NULL GROUP BY source, dest HAVING count(*) >= 9
)
SELECT source, dest, any_value(connections) AS connections, any_value(typicalGap) AS typicalGap,
  count(*) FILTER (WHERE 10 * abs(gap - typicalGap) <= typicalGap) / count(*) AS regularity
FROM typical JOIN gaps USING (source, dest) WHERE gap IS NOT NULL GROUP BY source, dest
