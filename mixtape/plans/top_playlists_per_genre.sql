-- The ten most-followed playlists per genre.
WITH members AS (
    SELECT DISTINCT e.pid, g.genre
    FROM (SELECT pid, unnest(tracks).artist_uri AS artist_uri FROM playlists) e
    JOIN (SELECT DISTINCT artist_uri, unnest(genres) AS genre FROM artist_meta) g USING (artist_uri)
),
followers AS (SELECT pid, max(num_followers) AS num_followers FROM playlists GROUP BY pid),
ranked AS (
    SELECT genre, pid, num_followers,
           row_number() OVER (PARTITION BY genre ORDER BY num_followers DESC NULLS LAST, pid ASC) AS rn
    FROM members JOIN followers USING (pid)
)
SELECT genre, CAST(rn AS INTEGER) AS rank, pid, num_followers FROM ranked WHERE rn <= 10
