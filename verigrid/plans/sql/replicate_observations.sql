SELECT * FROM obs_replica
UNION ALL
SELECT *, TIMESTAMPTZ '2024-06-15 00:00:00+00'
FROM obs_raw
WHERE obs_date > (SELECT coalesce(max(obs_date), DATE '1970-01-01') FROM obs_replica)
