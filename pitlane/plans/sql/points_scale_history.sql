-- Eras in which a finishing place earned the same points.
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
  FROM sprints_clean)
, counts AS (SELECT session_type, position, season, points, count(*) AS n FROM fact
             WHERE position IS NOT NULL AND points IS NOT NULL GROUP BY ALL),
usual AS (SELECT session_type, position, season, points, n, sum(n) OVER (PARTITION BY session_type, position, season) AS entries,
                 row_number() OVER (PARTITION BY session_type, position, season ORDER BY n DESC, points DESC) AS place FROM counts),
steps AS (SELECT *, row_number() OVER (PARTITION BY session_type, position ORDER BY season)
                 - row_number() OVER (PARTITION BY session_type, position, points ORDER BY season) AS era FROM usual WHERE place = 1)
SELECT session_type, position, min(season) AS first_season, max(season) AS last_season, points AS usual_points,
       CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(entries - n) AS BIGINT) AS exceptions
FROM steps GROUP BY session_type, position, points, era
