-- References to drivers, constructors, races or circuits that do not exist.
WITH results_clean AS (
  SELECT constructorId AS constructor_id, date, driverId AS driver_id, grid, laps,
         number, points, position, positionText AS position_text,
         array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, round, season, status, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId, constructorId, season, round
               ORDER BY batch_id DESC, date ASC NULLS LAST, grid ASC NULLS LAST, laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST, position ASC NULLS LAST, positionText ASC NULLS LAST, raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM race_results WHERE season IS NOT NULL AND round IS NOT NULL) WHERE rn = 1),
sprints_clean AS (
  SELECT constructorId AS constructor_id, date, driverId AS driver_id, grid, laps,
         number, points, position, positionText AS position_text,
         array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, round, season, status, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId, constructorId, season, round
               ORDER BY batch_id DESC, date DESC NULLS LAST, grid ASC NULLS LAST, laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST, position ASC NULLS LAST, positionText ASC NULLS LAST, raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM sprint_results WHERE season IS NOT NULL AND round IS NOT NULL) WHERE rn = 1),
fact AS (
  SELECT constructor_id, date, driver_id, grid, laps, number, points, position,
         position_text, round, season, status, 'RACE' AS session_type,
         position = 1 AS is_win, position BETWEEN 1 AND 3 AS is_podium,
         points > 0 AS has_points
  FROM results_clean
  UNION ALL
  SELECT constructor_id, date, driver_id, grid, laps, number, points, position,
         position_text, round, season, status, 'SPRINTS' AS session_type,
         position = 1, position BETWEEN 1 AND 3, points > 0
  FROM sprints_clean),
drivers_clean AS (
  SELECT driverId AS driver_id,
         array_to_string(list_transform(string_split(concat_ws(' ', name.givenName, name.familyName), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS driver_name,
         dateOfBirth AS date_of_birth, array_to_string(list_transform(string_split(nationality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY batch_id DESC,
               name IS NULL, name.givenName ASC NULLS LAST, name.familyName ASC NULLS LAST, dateOfBirth ASC NULLS LAST, nationality ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM drivers) WHERE rn = 1),
constructors_clean AS (
  SELECT constructorId AS constructor_id, name AS constructor_name,
         array_to_string(list_transform(string_split(nationality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY batch_id DESC,
               name ASC NULLS LAST, nationality ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM constructors) WHERE rn = 1),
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
        FROM circuits WHERE circuitId IS NOT NULL) WHERE rn = 1)
SELECT 'driver' AS reference_type, driver_id AS missing_key, count(*) AS rows FROM fact
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers_clean WHERE driver_id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'constructor', constructor_id, count(*) FROM fact
WHERE constructor_id IS NOT NULL
  AND constructor_id NOT IN (SELECT constructor_id FROM constructors_clean WHERE constructor_id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'race', CAST(season AS VARCHAR) || '/' || CAST(round AS VARCHAR), count(*) FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM races_clean r WHERE r.season = f.season AND r.round = f.round)
GROUP BY season, round
UNION ALL
SELECT 'circuit', circuit_id, count(*) FROM races_clean
WHERE circuit_id IS NOT NULL AND circuit_id NOT IN (SELECT circuit_id FROM circuits_clean)
GROUP BY ALL
