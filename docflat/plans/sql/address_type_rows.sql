-- Addresses paired with their address-type rows.
SELECT a.id, a.street, a.city, a.state, a.zip_code, a.zip_code_4, t.addr_type
FROM addresses a JOIN address_types t ON a.id = t.addr_id
