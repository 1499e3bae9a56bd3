-- Races that raised the record for wins, by a running maximum over all races.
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
        FROM drivers) WHERE rn = 1)
, wins AS (SELECT DISTINCT season, round, driver_id FROM results_clean WHERE position = 1 AND driver_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY driver_id ORDER BY season, round) AS record FROM wins),
races_won AS (SELECT season, round, max(record) AS most FROM counted GROUP BY ALL),
before AS (SELECT *, coalesce(max(most) OVER (ORDER BY season, round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stood
           FROM races_won),
raised AS (SELECT *, lead(season) OVER (ORDER BY season, round) AS beaten_season, lead(round) OVER (ORDER BY season, round) AS beaten_round
           FROM before WHERE most > stood)
SELECT c.season, c.round, c.driver_id, d.driver_name, c.record, r.beaten_season, r.beaten_round
FROM counted c JOIN raised r ON c.season = r.season AND c.round = r.round AND c.record > r.stood
LEFT JOIN drivers_clean d ON c.driver_id = d.driver_id
