-- Silver constructors: newest batch per id (NULL ids one group), title-cased nationality.
WITH constructors_clean AS (
  SELECT constructorId AS constructor_id, name AS constructor_name,
         array_to_string(list_transform(string_split(nationality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS nationality, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY batch_id DESC,
               name ASC NULLS LAST, nationality ASC NULLS LAST, url ASC NULLS LAST) AS rn
        FROM constructors) WHERE rn = 1)
SELECT * FROM constructors_clean
