-- Per pid: dated entries and the smallest, lower-median and largest release year; repeat rows dropped first.
WITH rows_once AS (SELECT DISTINCT * FROM playlists),
entries AS (SELECT pid, unnest(tracks).track_uri AS track_uri FROM rows_once),
years AS (
    SELECT DISTINCT track_uri,
           CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}')
                 AND CAST(substr(release_date, 1, 4) AS INTEGER) BETWEEN 1900 AND 2100
                THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year
    FROM track_meta
),
dated AS (SELECT pid, y.year FROM entries LEFT JOIN years y USING (track_uri)),
ordered AS (
    SELECT pid, year,
           row_number() OVER (PARTITION BY pid ORDER BY year) AS k,
           count(year) OVER (PARTITION BY pid) AS n
    FROM dated
)
SELECT pid, max(n) AS dated, CAST(min(year) AS INTEGER) AS min_year,
       CAST(min(CASE WHEN year IS NOT NULL AND k = CAST(ceil(n / 2) AS BIGINT) THEN year END) AS INTEGER) AS median_year,
       CAST(max(year) AS INTEGER) AS max_year
FROM ordered
GROUP BY pid
