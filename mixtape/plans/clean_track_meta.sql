-- Track lookups, one row per track URI.
SELECT DISTINCT track_uri, popularity, explicit, release_date
FROM track_meta
