SELECT actor_id, first_name, last_name,
       CAST(coalesce(len(list_filter(film_ids, lambda x: x IS NOT NULL)), 0) AS BIGINT) AS film_counts_of_actors
FROM actor
ORDER BY film_counts_of_actors DESC
