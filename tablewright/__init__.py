"""tablewright: Spark DataFrame jobs for cleaning, validating and analysing tables.

Subpackages:

* ``sources``   -- declared table schemas, readers and catalog/table writes.
* ``functions`` -- column expressions (text folding, date parsing, exact rounding).
* ``operators`` -- reusable DataFrame operators: schema changes, quality checks,
  row updates, skew-safe ranking and numbering, cleaning steps, reporting shapes,
  approximate summaries and classification helpers.
* ``plans``     -- the analytic jobs built from them (layoffs, workforce, rentals,
  heart-disease classification).
* ``streaming`` -- Structured Streaming ingests and continuously maintained reports.
"""

__version__ = "0.1.0"
