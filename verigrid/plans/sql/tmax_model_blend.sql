WITH matches AS (
    SELECT *, forecast_date >= DATE '2024-06-08' AS is_test FROM model_matches WHERE variable = 'tmax'
),
weights AS (
    SELECT forecast_day, count(*) AS n_train,
        regr_sxx(observed, gfs) + 1 AS gg, regr_sxx(observed, ecmwf) + 1 AS ee,
        regr_sxy(gfs, ecmwf) AS ge, regr_sxy(observed, gfs) AS gy, regr_sxy(observed, ecmwf) AS ey,
        (gy * ee - ey * ge) / (gg * ee - ge * ge) AS gfs_weight,
        (ey * gg - gy * ge) / (gg * ee - ge * ge) AS ecmwf_weight,
        avg(observed) - gfs_weight * avg(gfs) - ecmwf_weight * avg(ecmwf) AS intercept
    FROM matches
    WHERE NOT is_test
    GROUP BY forecast_day
)
SELECT forecast_day, n_train, count(observed) AS n_test, intercept, gfs_weight, ecmwf_weight,
    sqrt(avg(pow(intercept + gfs_weight * gfs + ecmwf_weight * ecmwf - observed, 2))) AS blend_rmse,
    sqrt(avg(pow(gfs - observed, 2))) AS gfs_rmse, sqrt(avg(pow(ecmwf - observed, 2))) AS ecmwf_rmse
FROM weights
LEFT JOIN (SELECT * FROM matches WHERE is_test) USING (forecast_day)
GROUP BY forecast_day, n_train, intercept, gfs_weight, ecmwf_weight
