WITH deliveries AS (
    SELECT partition_key, max(obs_date) AS last_date FROM obs_raw GROUP BY partition_key
),
marks AS (
    SELECT partition_key, greatest(
        DATE '1970-01-01',
        (SELECT max(last_date) FROM deliveries earlier WHERE earlier.partition_key < d.partition_key)
    ) AS mark
    FROM deliveries d
)
SELECT partition_key, mark, count(*) AS n_rows, count(*) FILTER (obs_date IS NULL) AS n_undated,
    count(*) FILTER (obs_date <= mark) AS n_late, count(*) FILTER (obs_date > mark) AS n_new,
    count(DISTINCT station) FILTER (obs_date <= mark) AS n_late_stations
FROM padded_reports
JOIN marks USING (partition_key)
GROUP BY partition_key, mark
