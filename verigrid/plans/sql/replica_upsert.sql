WITH latest AS (
    SELECT *, row(
        partition_key, obs_date, precipitation, station, temperature_maximum, temperature_minimum
    ) AS contents
    FROM (
        SELECT *, false AS in_source FROM obs_replica
        UNION ALL
        SELECT *, TIMESTAMPTZ '2024-06-15 00:00:00+00', true FROM obs_raw
    )
    QUALIFY row_number() OVER (
        PARTITION BY id, in_source
        ORDER BY partition_key DESC NULLS LAST, obs_date DESC NULLS LAST,
            precipitation DESC NULLS LAST, station DESC NULLS LAST,
            temperature_maximum DESC NULLS LAST, temperature_minimum DESC NULLS LAST, imported_at DESC
    ) = 1
),
changes AS (
    SELECT id, CASE
        WHEN bool_and(in_source) THEN 'inserted'
        WHEN NOT bool_or(in_source) THEN 'target_only'
        WHEN count(DISTINCT contents) = 1 THEN 'unchanged'
        ELSE 'updated'
    END AS change
    FROM latest
    GROUP BY id
)
SELECT * EXCLUDE (in_source, contents)
FROM latest
JOIN changes USING (id)
WHERE in_source = (change IN ('inserted', 'updated'))
