-- Share of unclassified race entries per season and constructor.
WITH results_clean AS (
  SELECT constructorId AS constructor_id, date, driverId AS driver_id, grid, laps,
         number, points, position, positionText AS position_text,
         array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, round, season, status, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId, constructorId, season, round
               ORDER BY batch_id DESC, date ASC NULLS LAST, grid ASC NULLS LAST, laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST, position ASC NULLS LAST, positionText ASC NULLS LAST, raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM race_results WHERE season IS NOT NULL AND round IS NOT NULL) WHERE rn = 1),
constructors_clean AS (
  SELECT constructorId AS constructor_id, name AS constructor_name,
         array_to_string(list_transform(string_split(nationality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY batch_id DESC,
               name ASC NULLS LAST, nationality ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM constructors) WHERE rn = 1)
, per AS (
  SELECT season, constructor_id, count(*) AS entries, count(position) AS classified
  FROM results_clean WHERE constructor_id IS NOT NULL GROUP BY ALL)
SELECT p.season, p.constructor_id, c.constructor_name, p.entries, p.classified,
       p.entries - p.classified AS not_classified,
       (p.entries - p.classified) / p.entries AS dnf_rate
FROM per p LEFT JOIN constructors_clean c ON p.constructor_id = c.constructor_id
