WITH counted AS (SELECT * FROM pair_errors WHERE variable = 'tmax' AND forecast_day >= 0)
SELECT model, own.run_datetime, own.forecast_date, station, count(h.error) AS n_history,
    list_reduce(
        list_prepend(0::DOUBLE, list(h.error ORDER BY h.run_datetime) FILTER (h.error IS NOT NULL)),
        lambda so_far, latest: 0.9 * so_far + 0.1 * latest
    ) AS bias,
    own.forecast - bias AS corrected_tmax
FROM counted own
LEFT JOIN LATERAL (
    SELECT run_datetime, error
    FROM counted
    WHERE model = own.model AND station = own.station AND forecast_day = own.forecast_day
        AND forecast_date < own.run_datetime::DATE
) h ON true
GROUP BY model, own.run_datetime, own.forecast_date, station, own.forecast
