-- Revenue of the films each actor is credited in; each payment once, ranked highest first.
WITH once AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment WHERE rental_id IS NOT NULL),
per_film AS (
    SELECT i.film_id, sum(o.amount) AS rev
    FROM once o
    JOIN rental r ON o.rental_id = r.rental_id
    JOIN inventory i ON r.inventory_id = i.inventory_id
    GROUP BY i.film_id),
credits AS (
    SELECT DISTINCT actor_id, film_id
    FROM (SELECT actor_id, unnest(film_ids) AS film_id FROM actor)
    WHERE film_id IS NOT NULL),
per_actor AS (
    SELECT c.actor_id, count(*) AS films, sum(p.rev) AS rev
    FROM credits c LEFT JOIN per_film p ON c.film_id = p.film_id
    GROUP BY c.actor_id),
rows AS (
    SELECT a.actor_id, a.first_name, a.last_name,
           CAST(coalesce(pa.films, 0) AS BIGINT) AS films,
           CAST(coalesce(pa.rev, 0) AS DECIMAL(18,2)) AS revenue
    FROM actor a LEFT JOIN per_actor pa ON a.actor_id = pa.actor_id)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM rows
