-- The smallest batch folder that the ledger has neither started nor completed.
WITH folders AS (
  SELECT DISTINCT regexp_extract(path, '^landing/([0-9]{4}-[0-9]{2})/.+', 1) AS batch_id
  FROM landing_files
  WHERE regexp_extract(path, '^landing/([0-9]{4}-[0-9]{2})/.+', 1) <> ''),
pending AS (
  SELECT batch_id FROM folders
  WHERE batch_id NOT IN (SELECT batch_id FROM batch_control
                         WHERE status IN ('in_progress', 'completed')))
SELECT coalesce(min(batch_id), '') AS p_batch_id,
       CASE WHEN min(batch_id) IS NULL THEN 'false' ELSE 'true' END AS has_batch
FROM pending
