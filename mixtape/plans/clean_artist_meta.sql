-- Artist lookups, one row per artist URI.
SELECT DISTINCT artist_uri, genres, popularity, followers
FROM artist_meta
