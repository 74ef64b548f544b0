-- Per genre: entries of its artists, distinct playlists and distinct artists.
WITH entries AS (SELECT pid, unnest(tracks).artist_uri AS artist_uri FROM playlists),
genres AS (SELECT DISTINCT artist_uri, unnest(genres) AS genre FROM artist_meta)
SELECT genre, count(*) AS entries, count(DISTINCT pid) AS playlists, count(DISTINCT artist_uri) AS artists
FROM entries JOIN genres USING (artist_uri)
GROUP BY genre
