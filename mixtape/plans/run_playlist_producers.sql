-- Every id that was sent before or is sent now, with the first of its sources.
SELECT pid, min_by(source, place) AS source
FROM (
    SELECT pid, 'earlier' AS source, 1 AS place FROM seen_ids
    UNION ALL
    SELECT pid, 'history', 2 FROM playlists
    UNION ALL
    SELECT id, 'api', 3 FROM api_payloads
)
GROUP BY pid
