"""metaforge: tournament and deck analytics as composable Spark DataFrame jobs.

Layers, bottom up:

* ``functions`` - column expressions: surrogate keys, exact percentage rounding,
  card-line and link parsing, date handling.
* ``sources`` - reading and writing raw tables and seeds, HTML page extraction,
  stamping extracted batches with load ids.
* ``operators`` - reusable relational operators: newest load per key, keyed
  merge, rule-based basket classification, as-of period assignment, top-k per
  group and data-quality checks.
* ``plans`` - the dimensional model, marts, suggestion stages, the metric
  layer, declared quality checks and the ingest and rebuild jobs.
* ``streaming`` - Structured Streaming versions of the keyed match table and
  the archetype statistics mart.
"""

__version__ = "0.1.0"
