-- Playlist ids that break a rule in any row, with the names of the rules.
WITH judged AS (
    SELECT pid,
           coalesce(len(list_distinct(list_transform(tracks, lambda t: t.album_uri))), 0) < 2 AS albums,
           coalesce(len(list_distinct(list_transform(tracks, lambda t: t.artist_uri))), 0) < 3 AS artists,
           modified_at % 86400 <> 0 AS date,
           coalesce(num_followers, 0) < 1 AS followers,
           NOT regexp_full_match(pid, '[0-9]+') AS pid_form,
           coalesce(list_transform(tracks, lambda t: t.pos) <> range(len(tracks)), false) AS positions,
           coalesce(len(tracks), 0) NOT BETWEEN 5 AND 250 AS size
    FROM playlists
),
merged AS (
    SELECT pid, count(*) AS versions, bool_or(albums) AS albums, bool_or(artists) AS artists, bool_or(date) AS date,
           bool_or(followers) AS followers, bool_or(pid_form) AS pid_form, bool_or(positions) AS positions, bool_or(size) AS size
    FROM judged
    GROUP BY pid
)
SELECT pid, versions, broken
FROM (SELECT pid, versions, list_filter([
          CASE WHEN albums THEN 'albums' END, CASE WHEN artists THEN 'artists' END, CASE WHEN date THEN 'date' END,
          CASE WHEN followers THEN 'followers' END, CASE WHEN pid_form THEN 'pid' END, CASE WHEN positions THEN 'positions' END,
          CASE WHEN versions > 1 THEN 'repeated' END, CASE WHEN size THEN 'tracks' END], lambda b: b IS NOT NULL) AS broken
      FROM merged)
WHERE len(broken) > 0
