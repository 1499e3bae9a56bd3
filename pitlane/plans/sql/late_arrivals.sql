-- Result rows per batch that arrived after the batch their race belongs to.
WITH r AS (
  SELECT batch_id,
         CASE WHEN date < DATE '2025-01-01' THEN '2025-01' ELSE strftime(date, '%Y-%m') END AS due,
         date
  FROM race_results)
SELECT batch_id, count(*) AS total_rows,
       count(*) FILTER (WHERE date IS NOT NULL AND batch_id > due) AS late_rows,
       CAST(max(date_diff('day', CAST(due || '-01' AS DATE), CAST(batch_id || '-01' AS DATE)))
            FILTER (WHERE date IS NOT NULL AND batch_id > due) AS INTEGER) AS max_days_late
FROM r GROUP BY batch_id
