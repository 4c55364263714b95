WITH records AS (
    SELECT file_name, regexp_extract(
        csv_line || ',', '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 5) || '$', ['a', 'b', 'c', 'd', 'e']
    ) AS r
    FROM station_csv
),
texts AS (
    SELECT file_name, list_transform(
        [r.a, r.b, r.c, r.d, r.e], lambda f: IF(f[1] = '"', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM records
),
typed AS (
    SELECT file_name, fields[1] AS id, fields[2] AS name, list_transform(fields, lambda f: CASE
        WHEN regexp_full_match(f, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
        THEN TRY_CAST(f AS DOUBLE)
    END) AS numbers
    FROM texts
)
SELECT file_name,
    CASE
        WHEN length(id) >= 11 THEN id
        WHEN id[1] IN ('+', '-') THEN id[1] || lpad(id[2:], 10, '0')
        ELSE lpad(id, 11, '0')
    END AS station,
    nullif(name, '') AS station_name,
    numbers[3] AS latitude, numbers[4] AS longitude, numbers[5] AS elevation
FROM typed
WHERE id NOT IN ('', 'STATION') AND abs(numbers[3]) <= 90 AND abs(numbers[4]) <= 180
