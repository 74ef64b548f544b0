-- Per catalogue popularity decile: tracks, tracks found in playlists, mean playlists per track.
WITH catalogue AS (
    SELECT DISTINCT track_uri, CAST(least(floor(popularity / 10), 9) AS INTEGER) AS decile
    FROM track_meta WHERE popularity IS NOT NULL
),
presence AS (
    SELECT t.track_uri, count(DISTINCT pid) AS playlists
    FROM (SELECT pid, unnest(tracks) AS t FROM playlists)
    GROUP BY t.track_uri
)
SELECT decile, count(*) AS tracks, count(*) FILTER (WHERE coalesce(playlists, 0) > 0) AS referenced,
       avg(coalesce(playlists, 0)) AS avg_playlists
FROM catalogue LEFT JOIN presence USING (track_uri)
GROUP BY decile
