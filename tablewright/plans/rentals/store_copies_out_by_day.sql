WITH days AS (
  SELECT CAST(unnest(generate_series(min(CAST(rental_date AS DATE)), max(CAST(rental_date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM rental),
taken AS (
  SELECT i.store_id, i.film_id, d.day, count(DISTINCT i.inventory_id) AS copies_out
  FROM rental r JOIN inventory i USING (inventory_id)
  JOIN days d ON CAST(r.rental_date AS DATE) <= d.day AND (r.return_date IS NULL OR CAST(r.return_date AS DATE) > d.day)
  GROUP BY ALL),
held AS (SELECT store_id, film_id, count(*) AS copies_held FROM inventory GROUP BY ALL)
SELECT store_id, film_id, day, copies_out, copies_held, copies_out = copies_held AS out_of_stock
FROM taken JOIN held USING (store_id, film_id)
