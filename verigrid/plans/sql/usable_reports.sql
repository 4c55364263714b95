-- The reports that count for the daily table.
SELECT *
FROM padded_reports
WHERE station IS NOT NULL AND obs_date IS NOT NULL
    AND temperature_maximum <> 9999.9 AND precipitation <> 99.9
