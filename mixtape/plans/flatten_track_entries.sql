-- One row per track entry with its playlist's pid, title and followers.
SELECT pid, name, num_followers, t.pos, t.artist_name, t.track_uri, t.artist_uri, t.track_name, t.album_uri,
       t.duration_ms, t.album_name
FROM (SELECT pid, name, num_followers, unnest(tracks) AS t FROM playlists)
