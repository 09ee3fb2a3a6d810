-- One range lookup on the archive.
SELECT 1749040200000::BIGINT AS initDatetime, 1749130200000::BIGINT AS endDatetime, 'Keledu' AS hostname,
       coalesce((SELECT list_sort(list(DISTINCT source)) FROM conn_archive
                 WHERE dest = 'Keledu' AND time BETWEEN 1749040200000 AND 1749130200000), []::VARCHAR[]) AS hostconnected
