-- Driver(s) with the most race wins at each circuit.
WITH results_clean AS (
  SELECT constructorId AS constructor_id, date, driverId AS driver_id, grid, laps,
         number, points, position, positionText AS position_text,
         array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, round, season, status, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId, constructorId, season, round
               ORDER BY batch_id DESC, date ASC NULLS LAST, grid ASC NULLS LAST, laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST, position ASC NULLS LAST, positionText ASC NULLS LAST, raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM race_results WHERE season IS NOT NULL AND round IS NOT NULL) WHERE rn = 1),
races_clean AS (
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
        FROM circuits WHERE circuitId IS NOT NULL) WHERE rn = 1),
drivers_clean AS (
  SELECT driverId AS driver_id,
         array_to_string(list_transform(string_split(concat_ws(' ', name.givenName, name.familyName), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS driver_name,
         dateOfBirth AS date_of_birth, array_to_string(list_transform(string_split(nationality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY batch_id DESC,
               name IS NULL, name.givenName ASC NULLS LAST, name.familyName ASC NULLS LAST, dateOfBirth ASC NULLS LAST, nationality ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM drivers) WHERE rn = 1)
, w AS (
  SELECT c.circuit_id, c.circuit_name, r.driver_id, count(*) AS wins
  FROM results_clean r
  JOIN races_clean ra ON r.season = ra.season AND r.round = ra.round
  JOIN circuits_clean c ON ra.circuit_id = c.circuit_id
  WHERE r.position = 1 AND r.driver_id IS NOT NULL GROUP BY ALL)
SELECT w.circuit_id, w.circuit_name, w.driver_id, d.driver_name, w.wins
FROM w LEFT JOIN drivers_clean d ON w.driver_id = d.driver_id
WHERE w.wins = (SELECT max(wins) FROM w w2 WHERE w2.circuit_id = w.circuit_id)
