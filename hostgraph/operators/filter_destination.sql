-- Archive rows received by one host, exact match.
SELECT time, source, dest, date FROM conn_archive WHERE dest = 'Keledu'
