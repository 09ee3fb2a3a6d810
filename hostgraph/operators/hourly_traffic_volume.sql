-- Per hour: rows and distinct senders, receivers and pairs.
SELECT (time - (((time) % 3600000) + 3600000) % 3600000) AS windowStart, count(*) AS connections, count(DISTINCT source) AS distinct_sources, count(DISTINCT dest) AS distinct_dests, count(DISTINCT (source, dest)) AS distinct_pairs FROM conn_archive GROUP BY 1
