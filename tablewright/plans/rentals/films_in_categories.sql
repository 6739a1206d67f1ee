SELECT f.title, f.length, fc.name
FROM film f JOIN film_category fc ON f.film_id = fc.film_id
WHERE fc.name IN ('Drama', 'Sports')
ORDER BY f.length DESC NULLS FIRST
