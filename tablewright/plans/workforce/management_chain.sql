WITH RECURSIVE walk(emp_id, cur, mgr, depth) AS (
  SELECT emp_id, emp_id, manager_id, 0 FROM employees
  UNION ALL
  SELECT w.emp_id, e.emp_id, e.manager_id, w.depth + 1
  FROM walk w JOIN employees e ON e.emp_id = w.mgr
  WHERE w.depth < (SELECT count(*) FROM employees)
),
last0 AS (
  SELECT emp_id, arg_max({'cur': cur, 'mgr': mgr}, depth) AS s, max(depth) AS depth
  FROM walk GROUP BY emp_id
),
last AS (SELECT emp_id, s.cur AS cur, s.mgr AS mgr, depth FROM last0
)
SELECT l.emp_id,
       CASE WHEN x.emp_id IS NULL THEN l.cur END AS top_manager_id,
       CAST(CASE WHEN x.emp_id IS NULL THEN l.depth END AS INTEGER) AS depth,
       (x.emp_id IS NULL AND l.mgr IS NOT NULL) AS broken
FROM last l LEFT JOIN (SELECT DISTINCT emp_id FROM employees) x ON x.emp_id = l.mgr
