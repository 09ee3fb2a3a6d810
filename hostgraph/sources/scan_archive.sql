-- The archive as stored.
SELECT time, source, dest, date FROM conn_archive
