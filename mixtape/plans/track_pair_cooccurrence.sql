-- Pairs of track URIs held together by at least ten playlists.
WITH sets AS (SELECT DISTINCT pid, unnest(tracks).track_uri AS t FROM playlists)
SELECT x.t AS track_a, y.t AS track_b, count(*) AS together
FROM sets x JOIN sets y ON x.pid = y.pid AND x.t < y.t
GROUP BY x.t, y.t
HAVING count(*) >= 10
