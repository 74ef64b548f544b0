-- Per duration band: rows, summed, mean and largest followers.
SELECT CASE
           WHEN duration_ms >= 0 AND duration_ms < 1000000 THEN 'short'
           WHEN duration_ms >= 1000000 AND duration_ms < 10000000 THEN 'medium'
           WHEN duration_ms >= 10000000 AND duration_ms < 10000000000000000 THEN 'long'
       END AS duration_type,
       count(*) AS playlists, CAST(sum(num_followers) AS BIGINT) AS followers,
       avg(num_followers) AS avg_followers, max(num_followers) AS max_followers
FROM playlists
GROUP BY 1
