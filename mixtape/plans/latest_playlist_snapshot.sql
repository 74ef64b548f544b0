-- One row per pid: the greatest modified_at, then the most followers.
SELECT pid, name, description,
       CASE lower(trim(collaborative)) WHEN 'true' THEN true WHEN 'false' THEN false END AS collaborative,
       modified_at, num_tracks, num_albums, num_artists, num_followers, num_edits, duration_ms, tracks
FROM (SELECT *, row_number() OVER (
          PARTITION BY pid ORDER BY modified_at DESC NULLS LAST, num_followers DESC NULLS LAST) AS rn
      FROM playlists)
WHERE rn = 1
