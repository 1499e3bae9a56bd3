-- Silver race results: one row per (driver, constructor, season, round),
-- NULL keys grouping together; newest batch wins, then the first row in
-- ascending order of the other landing columns, NULLs last.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY driverId, constructorId, season, round
      ORDER BY batch_id DESC, date ASC NULLS LAST, grid ASC NULLS LAST,
               laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST,
               position ASC NULLS LAST, positionText ASC NULLS LAST,
               raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
  FROM race_results
  WHERE season IS NOT NULL AND round IS NOT NULL
)
SELECT constructorId AS constructor_id, date, driverId AS driver_id, grid, laps,
       number, points, position, positionText AS position_text,
       array_to_string(list_transform(string_split(raceName, ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS race_name,
       round, season, status, batch_id
FROM ranked WHERE rn = 1
