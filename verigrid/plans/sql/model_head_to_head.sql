SELECT variable, forecast_day, count(*) AS n_matches, avg(g) AS gfs_mae, avg(e) AS ecmwf_mae,
    count(*) FILTER (round(g, 6) < round(e, 6)) AS gfs_wins,
    count(*) FILTER (round(g, 6) > round(e, 6)) AS ecmwf_wins,
    count(*) FILTER (round(g, 6) = round(e, 6)) AS n_ties
FROM (SELECT *, abs(gfs - observed) AS g, abs(ecmwf - observed) AS e FROM model_matches)
GROUP BY ALL
