-- Per (pid, genre): entries of the genre's artists, the pid's entries and their share; repeat rows dropped first.
WITH rows_once AS (SELECT DISTINCT * FROM playlists),
entries AS (SELECT pid, unnest(tracks).artist_uri AS artist_uri FROM rows_once),
totals AS (SELECT pid, count(*) AS total FROM entries GROUP BY pid),
genres AS (SELECT DISTINCT artist_uri, unnest(genres) AS genre FROM artist_meta)
SELECT e.pid, g.genre, count(*) AS entries, t.total, count(*) / t.total AS share
FROM entries e JOIN genres g USING (artist_uri) JOIN totals t USING (pid)
GROUP BY e.pid, g.genre, t.total
