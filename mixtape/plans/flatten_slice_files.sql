-- One typed row per playlist element of every valid slice file, with its file and index.
WITH valid AS (
    SELECT file_name, content
    FROM slice_docs
    WHERE CASE WHEN coalesce(json_valid(content), false)
               THEN coalesce(json_type(content) = 'OBJECT' AND json_type(content, '$.playlists') = 'ARRAY', false)
               ELSE false END
),
elements AS (
    SELECT file_name, CAST(n - 1 AS INTEGER) AS item, list[n] AS element
    FROM (SELECT file_name, json_extract(content, '$.playlists[*]') AS list FROM valid),
         LATERAL (SELECT unnest(range(1, len(list) + 1)) AS n)
),
typed AS (
    SELECT file_name, item,
           CASE WHEN json_type(element) = 'OBJECT' THEN element ELSE '{}' END AS v
    FROM elements
)
SELECT file_name, item,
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
FROM typed
