-- History rows whose stored totals are NULL or differ from the entries.
WITH actual AS (
    SELECT pid, num_tracks, num_albums, num_artists, duration_ms,
           CAST(coalesce(len(tracks), 0) AS BIGINT) AS actual_tracks,
           CAST(coalesce(len(list_distinct(list_transform(tracks, lambda t: t.album_uri)))
                + CASE WHEN list_count(list_transform(tracks, lambda t: t.album_uri)) < len(tracks) THEN 1 ELSE 0 END, 0) AS BIGINT) AS actual_albums,
           CAST(coalesce(len(list_distinct(list_transform(tracks, lambda t: t.artist_uri)))
                + CASE WHEN list_count(list_transform(tracks, lambda t: t.artist_uri)) < len(tracks) THEN 1 ELSE 0 END, 0) AS BIGINT) AS actual_artists,
           CAST(coalesce(list_sum(list_transform(tracks, lambda t: coalesce(t.duration_ms, 0))), 0) AS BIGINT) AS actual_duration_ms
    FROM playlists
)
SELECT pid, num_tracks, actual_tracks, num_albums, actual_albums, num_artists, actual_artists, duration_ms, actual_duration_ms
FROM actual
WHERE num_tracks IS DISTINCT FROM actual_tracks
   OR num_albums IS DISTINCT FROM actual_albums
   OR num_artists IS DISTINCT FROM actual_artists
   OR duration_ms IS DISTINCT FROM actual_duration_ms
