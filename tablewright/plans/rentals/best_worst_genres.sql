WITH g AS (
  SELECT fc.name, CAST(sum(p.amount) AS DECIMAL(25,2)) AS revenue
  FROM payment p LEFT JOIN rental r ON p.rental_id = r.rental_id LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN film_category fc ON i.film_id = fc.film_id
  WHERE fc.name IS NOT NULL
  GROUP BY fc.name)
SELECT * FROM (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, name) AS INTEGER) AS position, name, revenue FROM g
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY revenue ASC NULLS LAST, name) AS INTEGER), name, revenue FROM g) x
WHERE position <= 3
