-- Every archive row keyed by receiver and by sender.
SELECT time, dest AS host, 'in' AS direction, source AS peer FROM conn_archive
UNION ALL
SELECT time, source AS host, 'out' AS direction, dest AS peer FROM conn_archive
