SELECT company_key, list_sort(list(DISTINCT company)) AS spellings, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT company, strip_accents(lower(trim(company))) AS company_key FROM layoffs
      WHERE company IS NOT NULL) t
WHERE company_key <> ''
GROUP BY company_key
HAVING count(DISTINCT company) >= 2
