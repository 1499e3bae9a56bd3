-- Silver races: newest batch per (season, round), NULL keys kept, title-cased race name.
WITH races_clean AS (
  SELECT season, round, array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, date AS race_date,
         circuitId AS circuit_id, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY season, round ORDER BY batch_id DESC,
               url ASC NULLS LAST, raceName ASC NULLS LAST, date ASC NULLS LAST, circuitId ASC NULLS LAST) AS rn
        FROM races) WHERE rn = 1)
SELECT * FROM races_clean
