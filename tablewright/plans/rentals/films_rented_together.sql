WITH visit AS (
  SELECT DISTINCT r.customer_id, i.store_id, CAST(r.rental_date AS DATE) AS day, i.film_id
  FROM rental r JOIN inventory i USING (inventory_id)),
per_film AS (SELECT film_id, count(*) AS n FROM visit GROUP BY film_id),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, store_id, day FROM visit)),
pair AS (
  SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS visits
  FROM visit a JOIN visit b ON a.customer_id = b.customer_id AND a.store_id = b.store_id AND a.day = b.day
    AND a.film_id < b.film_id
  GROUP BY 1, 2)
SELECT film_a, film_b, visits, fa.n AS visits_a, fb.n AS visits_b,
       CAST(visits AS DOUBLE) * (SELECT n FROM total) / (CAST(fa.n AS DOUBLE) * fb.n) AS lift
FROM pair JOIN per_film fa ON fa.film_id = film_a JOIN per_film fb ON fb.film_id = film_b
