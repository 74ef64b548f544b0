-- The 100 albums found in the most distinct playlists.
SELECT CAST(row_number() OVER (ORDER BY playlists DESC, album_uri ASC) AS INTEGER) AS rank, album_uri, album_name, playlists, entries
FROM (SELECT t.album_uri, min(t.album_name) AS album_name, count(DISTINCT pid) AS playlists, count(*) AS entries
      FROM (SELECT pid, unnest(tracks) AS t FROM playlists)
      WHERE t.album_uri IS NOT NULL
      GROUP BY t.album_uri)
ORDER BY playlists DESC, album_uri ASC
LIMIT 100
