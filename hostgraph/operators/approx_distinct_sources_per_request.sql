-- Exact distinct-source counts per range request.
SELECT r."offset", r.hostname,
       (SELECT count(DISTINCT c.source) FROM conn_archive c
        WHERE c.dest = r.hostname AND c.time BETWEEN r.initDatetime AND r.endDatetime) AS approx_sources
FROM range_requests r
