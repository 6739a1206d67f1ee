SELECT CAST(min(replacement_cost) AS DECIMAL(5,2)) AS lowest_replacement_cost FROM film
