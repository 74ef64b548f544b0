-- Per pid: entries, entries with a known explicit flag, explicit ones and their share; repeat rows dropped first.
WITH rows_once AS (SELECT DISTINCT * FROM playlists),
entries AS (SELECT pid, unnest(tracks).track_uri AS track_uri FROM rows_once),
flags AS (SELECT DISTINCT track_uri, explicit FROM track_meta)
SELECT pid, count(*) AS entries, count(f.explicit) AS known,
       count(*) FILTER (WHERE f.explicit) AS explicit_entries,
       CASE WHEN count(f.explicit) > 0 THEN (count(*) FILTER (WHERE f.explicit)) / count(f.explicit) END AS share
FROM entries e LEFT JOIN flags f USING (track_uri)
GROUP BY pid
