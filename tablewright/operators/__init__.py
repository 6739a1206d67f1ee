"""Reusable DataFrame operators.

* ``joins``     -- null-safe joins, anti joins, joins to a per-key aggregate.
* ``ranking``   -- ranks, top rows per group, numbering, running totals and dense ids,
                   written so that one huge group never lands in a single task.
* ``schema``    -- column add/drop/rename/retype and insert defaults.
* ``quality``   -- declared-rule checks that return violating rows.
* ``mutation``  -- UPDATE/DELETE re-expressed as transforms returning the next state.
* ``cleaning``  -- deduplication, standardisation, backfill and audits.
* ``reporting`` -- KPI, pivot, subtotal, share, top/bottom and trend tables.
* ``approx``    -- sketches for distinct counts, heavy hitters and quantiles.
* ``classify``  -- features, scaling, split, k-NN and model evaluation.
"""
