SELECT name, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY name ORDER BY month) AS DECIMAL(25,2)) AS running_revenue
FROM (SELECT fc.name, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
             CAST(coalesce(sum(p.amount), 0) AS DECIMAL(25,2)) AS revenue
      FROM payment p LEFT JOIN rental r ON p.rental_id = r.rental_id LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN film_category fc ON i.film_id = fc.film_id
      WHERE fc.name IS NOT NULL
      GROUP BY 1, 2) m
