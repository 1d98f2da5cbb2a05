-- Persons per ten-year age band as of 2024-02-28; unknown ages form band -1.
WITH ages AS (SELECT CAST(CASE WHEN name.birthdate IS NULL THEN -1 ELSE trunc((20240228 - (year(name.birthdate) * 10000 + month(name.birthdate) * 100 + day(name.birthdate))) / 10000) END AS INTEGER) AS age FROM people_docs)
SELECT CAST(CASE WHEN age < 0 THEN -1 ELSE 10 * floor(age / 10) END AS INTEGER) AS band,
       count(*) AS people
FROM ages GROUP BY 1 ORDER BY 1
