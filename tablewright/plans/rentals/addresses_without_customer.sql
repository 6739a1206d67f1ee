SELECT a.*
FROM address a
WHERE NOT EXISTS (SELECT 1 FROM store_customer c WHERE c.address_id = a.address_id)
