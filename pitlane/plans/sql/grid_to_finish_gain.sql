-- Places gained from grid to finish per season and driver.
WITH results_clean AS (
  SELECT constructorId AS constructor_id, date, driverId AS driver_id, grid, laps,
         number, points, position, positionText AS position_text,
         array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, round, season, status, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId, constructorId, season, round
               ORDER BY batch_id DESC, date ASC NULLS LAST, grid ASC NULLS LAST, laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST, position ASC NULLS LAST, positionText ASC NULLS LAST, raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM race_results WHERE season IS NOT NULL AND round IS NOT NULL) WHERE rn = 1)
SELECT season, driver_id, count(*) AS races,
       CAST(sum(grid - position) AS BIGINT) AS total_gain,
       sum(grid - position) / count(*) AS mean_gain,
       CAST(max(grid - position) AS INTEGER) AS best_gain
FROM results_clean
WHERE driver_id IS NOT NULL AND grid > 0 AND position IS NOT NULL
GROUP BY season, driver_id
