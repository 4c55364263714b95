-- One position for each station of the CSV export.
SELECT station, longitude, latitude
FROM load_station_csv
QUALIFY row_number() OVER (PARTITION BY station ORDER BY latitude, longitude) = 1
