-- For each artist, the ten artists with the highest Jaccard similarity of their playlist sets.
WITH sets AS (SELECT DISTINCT pid, unnest(tracks).artist_uri AS a FROM playlists),
sizes AS (SELECT a, count(*) AS n FROM sets WHERE a IS NOT NULL GROUP BY a),
pairs AS (
    SELECT x.a AS artist_uri, y.a AS related_uri, count(*) AS together
    FROM sets x JOIN sets y ON x.pid = y.pid AND x.a <> y.a
    GROUP BY x.a, y.a
    HAVING count(*) >= 2
),
scored AS (
    SELECT artist_uri, related_uri, together, together / (sa.n + sb.n - together) AS jaccard
    FROM pairs JOIN sizes sa ON sa.a = artist_uri JOIN sizes sb ON sb.a = related_uri
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY artist_uri ORDER BY jaccard DESC, together DESC, related_uri ASC) AS rn
    FROM scored
)
SELECT artist_uri, CAST(rn AS INTEGER) AS rank, related_uri, together, jaccard FROM ranked WHERE rn <= 10
