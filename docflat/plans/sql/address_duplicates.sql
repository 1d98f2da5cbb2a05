-- Groups of ids holding the same address.
SELECT min(id) AS first_id, list(id ORDER BY id) AS ids, count(*) AS copies
FROM addresses GROUP BY street, city, state, zip_code, zip_code_4 HAVING count(*) >= 2
