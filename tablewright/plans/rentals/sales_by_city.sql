SELECT a.city, CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM payment p
JOIN store_customer c ON p.customer_id = c.customer_id
JOIN address a ON c.address_id = a.address_id
WHERE a.city_id IS NOT NULL
GROUP BY a.city
ORDER BY total_sales DESC NULLS FIRST
