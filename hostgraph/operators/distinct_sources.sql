-- Every host that ever connected to each receiver.
SELECT dest, list_sort(list(DISTINCT source)) AS sources FROM conn_archive GROUP BY dest
