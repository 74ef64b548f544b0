-- Album count, artist count (a NULL URI counting as one value) and duration recomputed from the entries.
SELECT pid, name, num_tracks,
       CAST(coalesce(len(list_distinct(list_transform(tracks, lambda t: t.album_uri)))
            + CASE WHEN list_count(list_transform(tracks, lambda t: t.album_uri)) < len(tracks) THEN 1 ELSE 0 END, 0) AS BIGINT) AS num_albums,
       CAST(coalesce(len(list_distinct(list_transform(tracks, lambda t: t.artist_uri)))
            + CASE WHEN list_count(list_transform(tracks, lambda t: t.artist_uri)) < len(tracks) THEN 1 ELSE 0 END, 0) AS BIGINT) AS num_artists,
       CAST(coalesce(list_sum(list_transform(tracks, lambda t: coalesce(t.duration_ms, 0))), 0) AS BIGINT) AS duration_ms
FROM playlists
