SELECT * EXCLUDE (model)
FROM run_cubes
WHERE model = 'ECMWF'
