SELECT a.address_id, a.address, a.address2, a.district, a.city_id, a.city, a.country_id,
       a.country, a.postal_code, a.phone,
       c.customer_id, c.store_id, c.first_name, c.last_name, c.email,
       c.address_id AS customer_address_id, c.active, c.create_date
FROM address a LEFT JOIN store_customer c ON a.address_id = c.address_id
WHERE c.first_name IS NULL
