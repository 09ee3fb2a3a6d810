-- Archive rows in a closed time range.
SELECT time, source, dest, date FROM conn_archive WHERE time BETWEEN 1749040200000 AND 1749130200000
