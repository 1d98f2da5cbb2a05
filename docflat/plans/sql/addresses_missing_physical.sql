-- Addresses without an exact physical use, with their number of uses.
SELECT a.id, a.state, (SELECT count(*) FROM address_types t WHERE t.addr_id = a.id) AS uses
FROM addresses a
WHERE NOT EXISTS (SELECT 1 FROM address_types t WHERE t.addr_id = a.id AND t.addr_type = 'physical')
