-- Driver standings: session fact (race + sprint, deduplicated per key) joined
-- to the deduplicated drivers, totals per season and driver, ranked by points
-- then wins with gaps.
WITH results AS (
  SELECT *, row_number() OVER (
      PARTITION BY driverId, constructorId, season, round
      ORDER BY batch_id DESC, date ASC NULLS LAST, grid ASC NULLS LAST,
               laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST,
               position ASC NULLS LAST, positionText ASC NULLS LAST,
               raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
  FROM race_results WHERE season IS NOT NULL AND round IS NOT NULL
), sprints AS (
  SELECT *, row_number() OVER (
      PARTITION BY driverId, constructorId, season, round
      ORDER BY batch_id DESC, date DESC NULLS LAST, grid ASC NULLS LAST,
               laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST,
               position ASC NULLS LAST, positionText ASC NULLS LAST,
               raceName ASC NULLS LAST, status ASC NULLS LAST, url ASC NULLS LAST) AS rn
  FROM sprint_results WHERE season IS NOT NULL AND round IS NOT NULL
), fact AS (
  SELECT driverId AS driver_id, season, points, position FROM results WHERE rn = 1
  UNION ALL
  SELECT driverId AS driver_id, season, points, position FROM sprints WHERE rn = 1
), drv AS (
  SELECT *, row_number() OVER (
      PARTITION BY driverId
      ORDER BY batch_id DESC, name IS NULL, name.givenName ASC NULLS LAST,
               name.familyName ASC NULLS LAST, dateOfBirth ASC NULLS LAST,
               nationality ASC NULLS LAST, url ASC NULLS LAST) AS rn
  FROM drivers
), dim AS (
  SELECT driverId AS driver_id,
         array_to_string(list_transform(string_split(
             concat_ws(' ', name.givenName, name.familyName), ' '),
             lambda w: upper(w[1]) || lower(w[2:])), ' ') AS driver_name,
         array_to_string(list_transform(string_split(nationality, ' '),
             lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality
  FROM drv WHERE rn = 1
), totals AS (
  SELECT f.season, f.driver_id, d.driver_name, d.nationality,
         count(*) AS race_starts,
         sum(CAST(f.points AS DOUBLE)) AS total_points,
         count(*) FILTER (WHERE f.position = 1) AS number_of_wins,
         count(*) FILTER (WHERE f.position BETWEEN 1 AND 3) AS number_of_podiums
  FROM fact f JOIN dim d ON f.driver_id = d.driver_id
  GROUP BY f.season, f.driver_id, d.driver_name, d.nationality
)
SELECT season, driver_id, driver_name, nationality,
       CAST(rank() OVER (PARTITION BY season
                         ORDER BY total_points DESC NULLS LAST,
                                  number_of_wins DESC) AS INTEGER) AS standing,
       race_starts, total_points, number_of_wins, number_of_podiums
FROM totals
