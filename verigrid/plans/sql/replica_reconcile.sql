WITH copied AS (SELECT * EXCLUDE (imported_at) FROM obs_replica)
SELECT obs_date,
    count(*) FILTER (kind = 'source') AS source_rows, count(*) FILTER (kind = 'target') AS target_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'surplus') AS surplus_rows,
    missing_rows + surplus_rows = 0 AS in_sync
FROM (
    SELECT obs_date, 'source' AS kind FROM obs_raw
    UNION ALL SELECT obs_date, 'target' FROM copied
    UNION ALL SELECT obs_date, 'missing' FROM (SELECT * FROM obs_raw EXCEPT ALL SELECT * FROM copied)
    UNION ALL SELECT obs_date, 'surplus' FROM (SELECT * FROM copied EXCEPT ALL SELECT * FROM obs_raw)
)
GROUP BY obs_date
