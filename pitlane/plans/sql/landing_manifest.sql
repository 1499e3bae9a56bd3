-- Per landing batch folder: data files, bytes, flag and readiness.
WITH latest AS (
  SELECT path, size_bytes, modified_at FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, size_bytes DESC) AS rn
    FROM landing_files) WHERE rn = 1
), rows AS (
  SELECT regexp_extract(path, '^landing/([0-9]{4}-[0-9]{2})/.+', 1) AS batch_id,
         regexp_matches(path, '^landing/[0-9]{4}-[0-9]{2}/flags/[^/]+\.flag$') AS is_flag,
         size_bytes, modified_at
  FROM latest
  WHERE regexp_extract(path, '^landing/([0-9]{4}-[0-9]{2})/.+', 1) <> ''
), per AS (
  SELECT batch_id,
         count(*) FILTER (WHERE NOT is_flag) AS data_files,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT is_flag), 0) AS BIGINT) AS total_bytes,
         bool_or(is_flag) AS has_flag,
         max(modified_at) FILTER (WHERE NOT is_flag) AS last_modified,
         min(modified_at) FILTER (WHERE is_flag) AS first_flag
  FROM rows GROUP BY batch_id)
SELECT batch_id, data_files, total_bytes, has_flag, last_modified,
       has_flag AND coalesce(last_modified <= first_flag, true) AS ready
FROM per
