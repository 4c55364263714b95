SELECT d.*,
    CASE WHEN n_new = n_reports THEN 'inserted' WHEN n_new = 0 THEN 'unchanged' ELSE 'updated' END
        AS change
FROM obs_daily d
JOIN (
    SELECT station, obs_date, count(*) FILTER (partition_key > '2024-06-05') AS n_new
    FROM usable_reports
    GROUP BY station, obs_date
) USING (station, obs_date)
