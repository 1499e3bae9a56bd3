-- NULL count per column of every landing table.
SELECT 'circuits' AS table_name, 'circuitId' AS column_name, count(*) FILTER (WHERE circuitId IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'circuitName' AS column_name, count(*) FILTER (WHERE circuitName IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lat' AS column_name, count(*) FILTER (WHERE lat IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'long' AS column_name, count(*) FILTER (WHERE "long" IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'locality' AS column_name, count(*) FILTER (WHERE locality IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'races' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'round' AS column_name, count(*) FILTER (WHERE round IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'raceName' AS column_name, count(*) FILTER (WHERE raceName IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'circuitId' AS column_name, count(*) FILTER (WHERE circuitId IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'constructors' AS table_name, 'constructorId' AS column_name, count(*) FILTER (WHERE constructorId IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'nationality' AS column_name, count(*) FILTER (WHERE nationality IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'drivers' AS table_name, 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'dateOfBirth' AS column_name, count(*) FILTER (WHERE dateOfBirth IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'nationality' AS column_name, count(*) FILTER (WHERE nationality IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'race_results' AS table_name, 'constructorId' AS column_name, count(*) FILTER (WHERE constructorId IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'grid' AS column_name, count(*) FILTER (WHERE grid IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'laps' AS column_name, count(*) FILTER (WHERE laps IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'number' AS column_name, count(*) FILTER (WHERE number IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'points' AS column_name, count(*) FILTER (WHERE points IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'position' AS column_name, count(*) FILTER (WHERE position IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'positionText' AS column_name, count(*) FILTER (WHERE positionText IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'raceName' AS column_name, count(*) FILTER (WHERE raceName IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'round' AS column_name, count(*) FILTER (WHERE round IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'race_results' AS table_name, 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS null_count, count(*) AS row_count FROM race_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'constructorId' AS column_name, count(*) FILTER (WHERE constructorId IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'grid' AS column_name, count(*) FILTER (WHERE grid IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'laps' AS column_name, count(*) FILTER (WHERE laps IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'number' AS column_name, count(*) FILTER (WHERE number IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'points' AS column_name, count(*) FILTER (WHERE points IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'position' AS column_name, count(*) FILTER (WHERE position IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'positionText' AS column_name, count(*) FILTER (WHERE positionText IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'raceName' AS column_name, count(*) FILTER (WHERE raceName IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'round' AS column_name, count(*) FILTER (WHERE round IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS null_count, count(*) AS row_count FROM sprint_results
