-- Groups of person documents with identical name records.
SELECT min(person_id) AS first_person_id, list(person_id ORDER BY person_id) AS person_ids,
       count(*) AS copies
FROM people_docs WHERE name IS NOT NULL
GROUP BY name HAVING count(*) >= 2
