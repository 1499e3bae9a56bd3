-- Career totals per driver from the driver standings.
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
lookup AS (
  SELECT array_to_string(list_transform(string_split(nationality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality, min(region) AS region
  FROM nationality_regions WHERE nationality IS NOT NULL GROUP BY 1),
dim_drv AS (
  SELECT d.*, l.region FROM drivers_clean d LEFT JOIN lookup l ON d.nationality = l.nationality),
dtotals AS (
  SELECT f.season, f.driver_id, d.driver_name, d.nationality,
         count(*) AS race_starts, sum(CAST(f.points AS DOUBLE)) AS total_points,
         count(*) FILTER (WHERE f.position = 1) AS number_of_wins,
         count(*) FILTER (WHERE f.position BETWEEN 1 AND 3) AS number_of_podiums
  FROM fact f JOIN dim_drv d ON f.driver_id = d.driver_id GROUP BY ALL),
dstand AS (
  SELECT season, driver_id, driver_name, nationality,
         CAST(rank() OVER (PARTITION BY season ORDER BY total_points DESC NULLS LAST,
                           number_of_wins DESC) AS INTEGER) AS standing,
         race_starts, total_points, number_of_wins, number_of_podiums
  FROM dtotals)
SELECT driver_id, driver_name, nationality, min(season) AS first_season,
       max(season) AS last_season, count(*) AS seasons,
       CAST(sum(race_starts) AS BIGINT) AS race_starts,
       CAST(sum(number_of_wins) AS BIGINT) AS wins,
       CAST(sum(number_of_podiums) AS BIGINT) AS podiums,
       sum(total_points) AS total_points,
       count(*) FILTER (WHERE standing = 1) AS titles
FROM dstand GROUP BY ALL
