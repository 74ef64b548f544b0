-- The 100 tracks found in the most distinct playlists.
SELECT CAST(row_number() OVER (ORDER BY playlists DESC, track_uri ASC) AS INTEGER) AS rank, track_uri, track_name, playlists
FROM (SELECT t.track_uri, min(t.track_name) AS track_name, count(DISTINCT pid) AS playlists
      FROM (SELECT pid, unnest(tracks) AS t FROM playlists)
      WHERE t.track_uri IS NOT NULL
      GROUP BY t.track_uri)
ORDER BY playlists DESC, track_uri ASC
LIMIT 100
