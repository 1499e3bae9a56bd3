-- Batches left in progress, or opened more than once.
SELECT batch_id,
       count(*) FILTER (WHERE status = 'in_progress') AS open_rows,
       count(*) FILTER (WHERE status = 'completed') AS completed_rows,
       min(created_timestamp) AS first_opened, max(updated_timestamp) AS last_touched,
       count(*) FILTER (WHERE status = 'in_progress') > 0
         AND count(*) FILTER (WHERE status = 'completed') = 0 AS stuck
FROM batch_control GROUP BY batch_id
HAVING (count(*) FILTER (WHERE status = 'in_progress') > 0
        AND count(*) FILTER (WHERE status = 'completed') = 0) OR count(*) > 1
