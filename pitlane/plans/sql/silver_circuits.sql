-- Silver circuits: NULL ids dropped, newest batch per id, title-cased name and locality.
WITH circuits_clean AS (
  SELECT circuitId AS circuit_id, array_to_string(list_transform(string_split(circuitName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS circuit_name,
         lat AS latitude, "long" AS longitude, array_to_string(list_transform(string_split(locality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS locality,
         country, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY batch_id DESC,
               url ASC NULLS LAST, circuitName ASC NULLS LAST, lat ASC NULLS LAST, "long" ASC NULLS LAST, locality ASC NULLS LAST, country ASC NULLS LAST) AS rn
        FROM circuits WHERE circuitId IS NOT NULL) WHERE rn = 1)
SELECT * FROM circuits_clean
