-- Race wins per decade and winner's region.
WITH results_clean AS (
  SELECT constructorId AS constructor_id, date, driverId AS driver_id, grid, laps,
         number, points, position, positionText AS position_text,
         array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, round, season, status, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId, constructorId, season, round
               ORDER BY batch_id DESC, date ASC NULLS LAST, grid ASC NULLS LAST, laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST, position ASC NULLS LAST, positionText ASC NULLS LAST, raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM race_results WHERE season IS NOT NULL AND round IS NOT NULL) WHERE rn = 1),
drivers_clean AS (
  SELECT driverId AS driver_id,
         array_to_string(list_transform(string_split(concat_ws(' ', name.givenName, name.familyName), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS driver_name,
         dateOfBirth AS date_of_birth, array_to_string(list_transform(string_split(nationality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY batch_id DESC,
               name IS NULL, name.givenName ASC NULLS LAST, name.familyName ASC NULLS LAST, dateOfBirth ASC NULLS LAST, nationality ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM drivers) WHERE rn = 1),
lookup AS (
  SELECT array_to_string(list_transform(string_split(nationality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality, min(region) AS region
  FROM nationality_regions WHERE nationality IS NOT NULL GROUP BY 1)
, dim_drv AS (SELECT d.*, l.region FROM drivers_clean d LEFT JOIN lookup l ON d.nationality = l.nationality)
SELECT CAST(r.season - r.season % 10 AS INTEGER) AS decade, d.region,
       count(*) AS wins, count(DISTINCT r.driver_id) AS drivers
FROM results_clean r JOIN dim_drv d ON r.driver_id = d.driver_id
WHERE r.position = 1 GROUP BY ALL
