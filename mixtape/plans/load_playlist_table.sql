-- Every history row as stored, collaborative as a boolean.
SELECT pid, name, description,
       CASE lower(trim(collaborative)) WHEN 'true' THEN true WHEN 'false' THEN false END AS collaborative,
       modified_at, num_tracks, num_albums, num_artists, num_followers, num_edits, duration_ms, tracks
FROM playlists
