-- Nationality to region with title-cased keys; conflicts keep the smallest region.
WITH lookup AS (
  SELECT array_to_string(list_transform(string_split(nationality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality, min(region) AS region
  FROM nationality_regions WHERE nationality IS NOT NULL GROUP BY 1)
SELECT * FROM lookup
