-- Meetings of constructors in races, by their best finishers.
WITH results_clean AS (
  SELECT constructorId AS constructor_id, date, driverId AS driver_id, grid, laps,
         number, points, position, positionText AS position_text,
         array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, round, season, status, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId, constructorId, season, round
               ORDER BY batch_id DESC, date ASC NULLS LAST, grid ASC NULLS LAST, laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST, position ASC NULLS LAST, positionText ASC NULLS LAST, raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM race_results WHERE season IS NOT NULL AND round IS NOT NULL) WHERE rn = 1)
, best AS (SELECT season, round, constructor_id, min(position) AS best FROM results_clean
           WHERE constructor_id IS NOT NULL GROUP BY ALL)
SELECT a.season, a.constructor_id AS constructor_a, b.constructor_id AS constructor_b, count(*) AS races_together,
       count(*) FILTER (WHERE coalesce(a.best, 1e9) < coalesce(b.best, 1e9)) AS a_ahead,
       count(*) FILTER (WHERE coalesce(b.best, 1e9) < coalesce(a.best, 1e9)) AS b_ahead
FROM best a JOIN best b ON a.season = b.season AND a.round = b.round AND a.constructor_id < b.constructor_id
GROUP BY ALL
