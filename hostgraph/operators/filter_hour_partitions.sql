-- Archive hours from the start's to the end's.
SELECT time, source, dest, date FROM conn_archive
WHERE date BETWEEN strftime(make_timestamp(1749040200000 * 1000), '%Y-%m-%d-%H') AND strftime(make_timestamp(1749130200000 * 1000), '%Y-%m-%d-%H')
