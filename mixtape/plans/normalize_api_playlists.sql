-- API payloads in the playlist shape: kept items numbered from 0, first artist only, derived totals.
WITH shaped AS (
    SELECT id AS pid,
           date_trunc('second', timezone('UTC', fetched_at)) AS timestamp,
           name,
           CAST(NULL AS VARCHAR) AS description,
           collaborative,
           tracks.total AS num_tracks,
           followers.total AS num_followers,
           coalesce(list_transform(list_filter(tracks.items, lambda i: i.track IS NOT NULL), lambda i, n: {
               'pos': CAST(n - 1 AS INTEGER),
               'artist_name': i.track.artists[1].name,
               'track_uri': i.track.uri,
               'artist_uri': i.track.artists[1].uri,
               'track_name': i.track.name,
               'album_uri': i.track.album.uri,
               'duration_ms': i.track.duration_ms,
               'album_name': i.track.album.name}), []) AS tracks
    FROM api_payloads
)
SELECT pid, timestamp, name, description, collaborative,
       CAST(epoch(timestamp) AS BIGINT) AS modified_at,
       num_tracks,
       CAST(len(list_distinct(list_transform(tracks, lambda t: t.album_uri)))
            + CASE WHEN list_count(list_transform(tracks, lambda t: t.album_uri)) < len(tracks) THEN 1 ELSE 0 END AS BIGINT) AS num_albums,
       CAST(len(list_distinct(list_transform(tracks, lambda t: t.artist_uri)))
            + CASE WHEN list_count(list_transform(tracks, lambda t: t.artist_uri)) < len(tracks) THEN 1 ELSE 0 END AS BIGINT) AS num_artists,
       num_followers,
       CAST(NULL AS BIGINT) AS num_edits,
       CAST(coalesce(list_sum(list_transform(tracks, lambda t: coalesce(t.duration_ms, 0))), 0) AS BIGINT) AS duration_ms,
       tracks
FROM shaped
