WITH ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY id, obs_date NULLS FIRST, partition_key NULLS FIRST, precipitation NULLS FIRST,
            station NULLS FIRST, temperature_maximum NULLS FIRST, temperature_minimum NULLS FIRST
    ) AS place, greatest(count(*) OVER () - 10, 0) AS before_tail
    FROM obs_raw
)
SELECT 'head' AS side, place::INT AS row_no, * EXCLUDE (place, before_tail)
FROM ordered
WHERE place <= 20
UNION ALL
SELECT 'tail', (place - before_tail)::INT, * EXCLUDE (place, before_tail)
FROM ordered
WHERE place > before_tail
