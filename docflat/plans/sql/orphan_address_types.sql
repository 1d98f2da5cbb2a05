-- Address-type rows that point at no address.
SELECT t.id, t.addr_id, t.addr_type FROM address_types t
WHERE t.addr_id IS NULL OR NOT EXISTS (SELECT 1 FROM addresses a WHERE a.id = t.addr_id)
