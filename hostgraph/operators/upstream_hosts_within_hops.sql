-- Hosts reaching the target through at most three connections in the range.
WITH RECURSIVE e AS (SELECT DISTINCT source, dest FROM conn_archive WHERE time BETWEEN 1749040200000 AND 1749130200000 AND source <> dest),
walk(host, hops) AS (
  SELECT 'Tirupo', 0
  UNION
  SELECT e.source, walk.hops + 1 FROM walk JOIN e ON e.dest = walk.host WHERE walk.hops < 3
)
SELECT host, CAST(min(hops) AS INTEGER) AS hops FROM walk WHERE host <> 'Tirupo' GROUP BY host
