-- Means per sliding ten-minute window (slide five minutes), rounded half to even exactly.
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
SELECT make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 600) * 1000000) AS window_end,
       CASE WHEN count(num_tracks) > 0 THEN CAST((CAST(sum(num_tracks) AS HUGEINT) * 100 // count(num_tracks)) + CASE WHEN 2 * (CAST(sum(num_tracks) AS HUGEINT) * 100 % count(num_tracks)) > count(num_tracks) OR (2 * (CAST(sum(num_tracks) AS HUGEINT) * 100 % count(num_tracks)) = count(num_tracks) AND (CAST(sum(num_tracks) AS HUGEINT) * 100 // count(num_tracks)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_num_tracks,
       CASE WHEN count(num_albums) > 0 THEN CAST((CAST(sum(num_albums) AS HUGEINT) * 100 // count(num_albums)) + CASE WHEN 2 * (CAST(sum(num_albums) AS HUGEINT) * 100 % count(num_albums)) > count(num_albums) OR (2 * (CAST(sum(num_albums) AS HUGEINT) * 100 % count(num_albums)) = count(num_albums) AND (CAST(sum(num_albums) AS HUGEINT) * 100 // count(num_albums)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_num_albums,
       CASE WHEN count(num_followers) > 0 THEN CAST((CAST(sum(num_followers) AS HUGEINT) * 100 // count(num_followers)) + CASE WHEN 2 * (CAST(sum(num_followers) AS HUGEINT) * 100 % count(num_followers)) > count(num_followers) OR (2 * (CAST(sum(num_followers) AS HUGEINT) * 100 % count(num_followers)) = count(num_followers) AND (CAST(sum(num_followers) AS HUGEINT) * 100 // count(num_followers)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_num_followers,
       CASE WHEN count(duration_ms) > 0 THEN CAST((CAST(sum(duration_ms) AS HUGEINT) * 100 // count(duration_ms)) + CASE WHEN 2 * (CAST(sum(duration_ms) AS HUGEINT) * 100 % count(duration_ms)) > count(duration_ms) OR (2 * (CAST(sum(duration_ms) AS HUGEINT) * 100 % count(duration_ms)) = count(duration_ms) AND (CAST(sum(duration_ms) AS HUGEINT) * 100 // count(duration_ms)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_duration_ms,
       CASE WHEN count(num_artists) > 0 THEN CAST((CAST(sum(num_artists) AS HUGEINT) * 100 // count(num_artists)) + CASE WHEN 2 * (CAST(sum(num_artists) AS HUGEINT) * 100 % count(num_artists)) > count(num_artists) OR (2 * (CAST(sum(num_artists) AS HUGEINT) * 100 % count(num_artists)) = count(num_artists) AND (CAST(sum(num_artists) AS HUGEINT) * 100 // count(num_artists)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_num_artists
FROM (SELECT *, unnest([s, s - 300]) AS w
      FROM (SELECT *, CAST(floor(epoch(timestamp) / 300) AS BIGINT) * 300 AS s FROM decoded WHERE timestamp IS NOT NULL))
GROUP BY w
