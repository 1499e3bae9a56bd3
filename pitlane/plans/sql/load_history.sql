-- Rows per batch and keys seen for the first time or again.
WITH k AS (
  SELECT DISTINCT driverId, constructorId, season, round, batch_id FROM race_results),
f AS (
  SELECT *, min(batch_id) OVER (PARTITION BY driverId, constructorId, season, round) AS first_batch FROM k)
SELECT f.batch_id,
       (SELECT count(*) FROM race_results r WHERE r.batch_id = f.batch_id) AS rows_loaded,
       count(*) FILTER (WHERE batch_id = first_batch) AS new_keys,
       count(*) FILTER (WHERE batch_id <> first_batch) AS repeat_keys
FROM f GROUP BY f.batch_id
