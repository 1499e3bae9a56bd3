-- Race dimension: cleaned races joined to cleaned circuits.
WITH races_clean AS (
  SELECT season, round, array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, date AS race_date,
         circuitId AS circuit_id, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY season, round ORDER BY batch_id DESC,
               url ASC NULLS LAST, raceName ASC NULLS LAST, date ASC NULLS LAST, circuitId ASC NULLS LAST) AS rn
        FROM races) WHERE rn = 1),
circuits_clean AS (
  SELECT circuitId AS circuit_id, array_to_string(list_transform(string_split(circuitName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS circuit_name,
         lat AS latitude, "long" AS longitude, array_to_string(list_transform(string_split(locality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS locality,
         country, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY batch_id DESC,
               url ASC NULLS LAST, circuitName ASC NULLS LAST, lat ASC NULLS LAST, "long" ASC NULLS LAST, locality ASC NULLS LAST, country ASC NULLS LAST) AS rn
        FROM circuits WHERE circuitId IS NOT NULL) WHERE rn = 1)
SELECT r.season, r.round, r.race_name, r.race_date, c.circuit_name, c.locality, c.country
FROM races_clean r JOIN circuits_clean c ON r.circuit_id = c.circuit_id
