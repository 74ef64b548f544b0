-- Payloads whose returned tracks fall short of the total, or whose items or total are missing.
SELECT id, timezone('UTC', fetched_at) AS fetched_at, total, returned, total - returned AS missing
FROM (SELECT id, fetched_at, tracks.total AS total, tracks.items IS NULL AS no_items,
             CAST(coalesce(len(list_filter(tracks.items, lambda i: i.track IS NOT NULL)), 0) AS BIGINT) AS returned
      FROM api_payloads)
WHERE returned < total OR no_items OR total IS NULL
