SELECT DISTINCT *
FROM forecast_rows
