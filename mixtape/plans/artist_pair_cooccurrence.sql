-- Pairs of artist URIs held together by at least five playlists.
WITH sets AS (SELECT DISTINCT pid, unnest(tracks).artist_uri AS a FROM playlists)
SELECT x.a AS artist_a, y.a AS artist_b, count(*) AS together
FROM sets x JOIN sets y ON x.pid = y.pid AND x.a < y.a
GROUP BY x.a, y.a
HAVING count(*) >= 5
