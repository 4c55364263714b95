SELECT model, forecast_day, threshold_mm,
    count(*) FILTER (expected AND happened) AS hits,
    count(*) FILTER (NOT expected AND happened) AS misses,
    count(*) FILTER (expected AND NOT happened) AS false_alarms,
    count(*) FILTER (NOT expected AND NOT happened) AS correct_negatives,
    hits / nullif(hits + misses, 0) AS detection_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
    hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM (
    SELECT *, round(forecast, 6) >= threshold_mm AS expected,
        round(observed, 6) >= threshold_mm AS happened
    FROM pair_errors, unnest([5, 10, 20, 30, 40, 50, 70, 90, 120, 150, 200, 250]) t(threshold_mm)
    WHERE variable = 'precipitation'
)
GROUP BY model, forecast_day, threshold_mm
