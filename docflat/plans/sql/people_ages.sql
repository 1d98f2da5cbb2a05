-- Age in completed years as of 2024-02-28 for every person document.
SELECT person_id, name.birthdate AS birthdate, CAST(CASE WHEN name.birthdate IS NULL THEN -1 ELSE trunc((20240228 - (year(name.birthdate) * 10000 + month(name.birthdate) * 100 + day(name.birthdate))) / 10000) END AS INTEGER) AS age
FROM people_docs
