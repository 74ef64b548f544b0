-- Per artist URI: entries, distinct playlists, distinct tracks and the summed followers of its playlists.
WITH entries AS (
    SELECT pid, t.artist_uri, t.track_uri
    FROM (SELECT pid, unnest(tracks) AS t FROM playlists)
    WHERE t.artist_uri IS NOT NULL
),
pid_followers AS (
    SELECT pid, max(num_followers) AS followers FROM playlists GROUP BY pid
),
per_pid AS (
    SELECT artist_uri, pid, count(*) AS n FROM entries GROUP BY artist_uri, pid
)
SELECT r.artist_uri, r.entries, r.playlists, coalesce(t.tracks, 0) AS tracks, r.followers
FROM (SELECT artist_uri, CAST(sum(n) AS BIGINT) AS entries, count(*) AS playlists, CAST(sum(f.followers) AS BIGINT) AS followers
      FROM per_pid JOIN pid_followers f USING (pid)
      GROUP BY artist_uri) r
LEFT JOIN (SELECT artist_uri, count(DISTINCT track_uri) AS tracks FROM entries GROUP BY artist_uri) t USING (artist_uri)
