SELECT concat(coalesce(a.country, ''), ', ', coalesce(a.city, '')) AS location,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM payment p
LEFT JOIN store_customer c ON p.customer_id = c.customer_id
LEFT JOIN address a ON c.address_id = a.address_id
GROUP BY 1
ORDER BY total_sales ASC NULLS LAST
