-- Per artist name, the ten most-followed playlists holding it, kept apart by pid.
WITH entries AS (
    SELECT t.artist_name, pid, name, num_followers
    FROM (SELECT pid, name, num_followers, unnest(tracks) AS t FROM playlists)
),
best AS (
    SELECT artist_name, pid, name,
           max(num_followers) OVER (PARTITION BY artist_name, pid) AS num_followers,
           row_number() OVER (
               PARTITION BY artist_name, pid ORDER BY num_followers DESC NULLS LAST, name ASC NULLS LAST) AS pick
    FROM entries
),
ranked AS (
    SELECT artist_name, pid, name, num_followers,
           row_number() OVER (
               PARTITION BY artist_name
               ORDER BY num_followers DESC NULLS LAST, name ASC NULLS LAST, pid ASC) AS rn
    FROM best
    WHERE pick = 1
)
SELECT artist_name, CAST(rn AS INTEGER) AS rank, pid, name, num_followers
FROM ranked
WHERE rn <= 10
