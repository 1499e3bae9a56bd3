-- Result keys landing more than once, with batches and distinct versions.
SELECT driverId, constructorId, season, round, count(*) AS rows,
       count(DISTINCT batch_id) AS batches,
       count(DISTINCT (date, grid, laps, number, points, position, positionText, raceName, status, url)) AS versions
FROM race_results GROUP BY driverId, constructorId, season, round HAVING count(*) > 1
