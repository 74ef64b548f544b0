-- Score of every (artist, title, followers, size) group.
WITH messages AS (
    SELECT msg_offset, broker_time, value, is_object,
           CASE WHEN is_object THEN value ELSE '{}' END AS v
    FROM (SELECT msg_offset, timezone('UTC', broker_time) AS broker_time, value,
                 CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
          FROM playlist_messages)
),
decoded AS (
    SELECT msg_offset, broker_time,
           CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp(CAST(json_extract(v, '$.timestamp') AS BIGINT) * 1000000) END AS timestamp,
           CASE WHEN json_type(v, '$.pid') NOT IN ('NULL') THEN json_extract_string(v, '$.pid') END AS pid,
           CASE WHEN json_type(v, '$.name') NOT IN ('NULL') THEN json_extract_string(v, '$.name') END AS name,
           CASE WHEN json_type(v, '$.description') NOT IN ('NULL') THEN json_extract_string(v, '$.description') END AS description,
           CASE lower(trim(json_extract_string(v, '$.collaborative')))
                WHEN 'true' THEN true WHEN 'false' THEN false END AS collaborative,
           CASE WHEN json_type(v, '$.modified_at') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.modified_at') AS BIGINT) END AS modified_at,
           CASE WHEN json_type(v, '$.num_tracks') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.num_tracks') AS BIGINT) END AS num_tracks,
           CASE WHEN json_type(v, '$.num_albums') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.num_albums') AS BIGINT) END AS num_albums,
           CASE WHEN json_type(v, '$.num_artists') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.num_artists') AS BIGINT) END AS num_artists,
           CASE WHEN json_type(v, '$.num_followers') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.num_followers') AS BIGINT) END AS num_followers,
           CASE WHEN json_type(v, '$.num_edits') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.num_edits') AS BIGINT) END AS num_edits,
           CASE WHEN json_type(v, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.duration_ms') AS BIGINT) END AS duration_ms,
           CASE WHEN json_type(v, '$.tracks') = 'ARRAY' THEN json_transform(json_extract(v, '$.tracks'),
                '[{"pos": "INTEGER", "artist_name": "VARCHAR", "track_uri": "VARCHAR", "artist_uri": "VARCHAR", "track_name": "VARCHAR", "album_uri": "VARCHAR", "duration_ms": "BIGINT", "album_name": "VARCHAR"}]') END AS tracks
    FROM messages
)
SELECT t.artist_name, name, num_followers, num_tracks, count(*) AS num_artist_tracks,
       CASE WHEN num_tracks IS NULL OR num_tracks = 0 OR num_followers IS NULL OR num_followers <= 0 THEN NULL ELSE (CAST(count(*) AS DOUBLE) / num_tracks) * ln(num_followers) * count(*) END AS index
FROM (SELECT name, num_followers, num_tracks, unnest(tracks) AS t FROM decoded)
GROUP BY t.artist_name, name, num_followers, num_tracks
