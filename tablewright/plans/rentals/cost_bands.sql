SELECT price_category, CAST(count(*) AS BIGINT) AS total_count
FROM (
  SELECT CASE WHEN replacement_cost <= 19.99 THEN 'LOW'
              WHEN replacement_cost BETWEEN 20.00 AND 24.99 THEN 'MEDIUM'
              ELSE 'HIGH' END AS price_category
  FROM film) b
GROUP BY price_category
