SELECT p.payment_id, p.payment_date, p.amount, p.staff_id, p.customer_id, p.rental_id,
       r.inventory_id, i.store_id, f.film_id, f.title, fc.name AS category,
       a.district, a.city, a.country
FROM payment p
LEFT JOIN rental r ON p.rental_id = r.rental_id
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN film f ON i.film_id = f.film_id
LEFT JOIN film_category fc ON f.film_id = fc.film_id
LEFT JOIN store_customer c ON p.customer_id = c.customer_id
LEFT JOIN address a ON c.address_id = a.address_id
