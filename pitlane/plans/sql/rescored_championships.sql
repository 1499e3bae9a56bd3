-- Driver tables as landed and under one points scale.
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
        FROM drivers) WHERE rn = 1)
, totals AS (
  SELECT f.season, f.driver_id, d.driver_name, sum(CAST(f.points AS DOUBLE)) AS total,
         count(*) FILTER (WHERE f.position = 1) AS wins,
         CAST(sum(coalesce(CASE WHEN session_type = 'RACE' THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][CASE WHEN f.position > 0 THEN f.position END]
                                ELSE [8, 7, 6, 5, 4, 3, 2, 1][CASE WHEN f.position > 0 THEN f.position END] END, 0)) AS BIGINT) AS rescored
  FROM fact f JOIN drivers_clean d ON f.driver_id = d.driver_id GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY season ORDER BY total DESC NULLS LAST, wins DESC) AS standing,
         rank() OVER (PARTITION BY season ORDER BY rescored DESC, wins DESC) AS again
  FROM totals)
SELECT season, driver_id, driver_name, standing, rescored AS rescored_points, again AS rescored_standing,
       standing - again AS places_gained
FROM ranked
