SELECT i.store_id, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(*) FILTER (WHERE r.return_date IS NOT NULL AND f.rental_duration IS NOT NULL
                               AND r.return_date > r.rental_date + to_days(f.rental_duration)) AS BIGINT) AS late_returns,
       CAST(count(*) FILTER (WHERE r.return_date IS NULL) AS BIGINT) AS still_out,
       CAST(count(*) FILTER (WHERE r.return_date IS NOT NULL AND f.rental_duration IS NOT NULL
                               AND r.return_date > r.rental_date + to_days(f.rental_duration)) AS DOUBLE)
         / count(*) AS late_share
FROM rental r
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN film f ON i.film_id = f.film_id
GROUP BY i.store_id
