-- Failing person documents with the first failed check.
SELECT person_id, reason FROM (
  SELECT person_id,
         CASE WHEN name IS NULL THEN 'null_name'
              WHEN name.givenName IS NULL OR regexp_matches(name.givenName, '^\s*$') THEN 'missing_given_name'
              WHEN name.surname IS NULL OR regexp_matches(name.surname, '^\s*$') THEN 'missing_surname'
              WHEN name.birthdate > DATE '2024-02-28' THEN 'future_birthdate'
         END AS reason
  FROM people_docs)
WHERE reason IS NOT NULL
