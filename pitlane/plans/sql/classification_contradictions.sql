-- Contradictions within a session's rows, row by row.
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
races_clean AS (
  SELECT season, round, array_to_string(list_transform(string_split(raceName, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name, date AS race_date,
         circuitId AS circuit_id, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY season, round ORDER BY batch_id DESC,
               url ASC NULLS LAST, raceName ASC NULLS LAST, date ASC NULLS LAST, circuitId ASC NULLS LAST) AS rn
        FROM races) WHERE rn = 1)
, s AS (SELECT season, round, session_type, position, points, driver_id, date FROM fact),
found AS (
  SELECT season, round, session_type, 'shared_position' AS problem, position AS item FROM s
  WHERE position IS NOT NULL GROUP BY ALL HAVING count(*) > 1
  UNION ALL
  SELECT season, round, session_type, 'missing_position', n FROM (
    SELECT season, round, session_type, unnest(range(1, max(position) + 1)) AS n FROM s GROUP BY season, round, session_type) w
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.season = w.season AND s.round = w.round AND s.session_type = w.session_type AND s.position = w.n)
  UNION ALL
  SELECT season, round, session_type, 'points_order', 0 FROM s
  WHERE EXISTS (SELECT 1 FROM s o WHERE o.season = s.season AND o.round = s.round AND o.session_type = s.session_type
                AND o.position < s.position AND o.points < s.points)
  UNION ALL
  SELECT season, round, session_type, 'unplaced_points', 0 FROM s WHERE position IS NULL AND points > 0
  UNION ALL
  SELECT season, round, session_type, 'repeated_driver', 0 FROM s WHERE driver_id IS NOT NULL
  GROUP BY season, round, session_type, driver_id HAVING count(*) > 1
  UNION ALL
  SELECT s.season, s.round, s.session_type, 'race_date', 0 FROM s JOIN races_clean r ON s.season = r.season AND s.round = r.round
  WHERE s.session_type = 'RACE' AND s.date <> r.race_date)
SELECT season, round, session_type, problem, count(*) AS cases FROM found GROUP BY ALL
