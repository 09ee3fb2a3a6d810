-- Every range request answered outbound: hosts the requested host connected to.
SELECT r."offset", r.initDatetime, r.endDatetime, r.hostname,
       coalesce((SELECT list_sort(list(DISTINCT c.dest)) FROM conn_archive c
                 WHERE c.source = r.hostname AND c.time BETWEEN r.initDatetime AND r.endDatetime),
                []::VARCHAR[]) AS hostreached
FROM range_requests r
