-- One watch request per host and hour.
SELECT (requestTime - (((requestTime) % 3600000) + 3600000) % 3600000) AS windowStart, hostname, min("offset") AS first_offset, count(*) AS requests FROM watch_requests GROUP BY 1, 2
