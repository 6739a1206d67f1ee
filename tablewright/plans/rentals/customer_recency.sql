-- Customers by days since their last rental, counted to the latest rental date in the table.
WITH as_of AS (SELECT CAST(max(rental_date) AS DATE) AS d FROM rental),
per_customer AS (SELECT customer_id, count(*) AS n, max(rental_date) AS last_rental FROM rental GROUP BY customer_id),
joined AS (
    SELECT c.customer_id, c.store_id, CAST(coalesce(p.n, 0) AS BIGINT) AS rentals, p.last_rental,
           CAST(datediff('day', CAST(p.last_rental AS DATE), (SELECT d FROM as_of)) AS INTEGER) AS days_since_last
    FROM store_customer c LEFT JOIN per_customer p ON c.customer_id = p.customer_id)
SELECT *, CASE WHEN last_rental IS NULL THEN 'never'
               WHEN days_since_last <= 30 THEN 'active'
               WHEN days_since_last <= 90 THEN 'lapsing'
               ELSE 'lapsed' END AS segment
FROM joined
