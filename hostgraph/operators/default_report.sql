-- The empty report each watched key starts from.
SELECT DISTINCT (requestTime - (((requestTime) % 3600000) + 3600000) % 3600000) AS windowStart, hostname AS hostnameRequest, []::VARCHAR[] AS hostConnected, []::VARCHAR[] AS hostReceived, {'hostname': 'noHostnameCount', 'count': 0::BIGINT} AS hostWithMostConnections FROM watch_requests
