-- Track names carried by two or more distinct track URIs.
SELECT t.track_name, count(DISTINCT t.track_uri) AS uris, count(*) AS entries, count(DISTINCT pid) AS playlists
FROM (SELECT pid, unnest(tracks) AS t FROM playlists)
WHERE t.track_name IS NOT NULL
GROUP BY t.track_name
HAVING count(DISTINCT t.track_uri) >= 2
