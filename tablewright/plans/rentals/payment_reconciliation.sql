WITH paid AS (SELECT DISTINCT payment_id, rental_id, customer_id, amount FROM payment)
SELECT CASE WHEN p.rental_id IS NULL THEN 'no_rental_id' WHEN r.rental_id IS NULL THEN 'unknown_rental'
            ELSE 'other_customer' END AS finding, p.payment_id, p.rental_id, p.customer_id, p.amount
FROM paid p LEFT JOIN rental r ON r.rental_id = p.rental_id
WHERE r.rental_id IS NULL OR r.customer_id <> p.customer_id
UNION ALL
SELECT 'no_payment', NULL, rental_id, customer_id, NULL FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.rental_id = r.rental_id)
