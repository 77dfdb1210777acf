"""Marketplace analytics on Spark.

Load raw marketplace exports into typed, key-checked tables, then compute the
dashboard views (item details, order summaries, customer spending, lead times,
regional sales and flows, listing quality) as DataFrame functions.

Subpackages:

* ``functions`` - column expressions (distance, name folding, dates).
* ``sources``   - readers and writers (CSV, gzip CSV, JDBC, JSON export).
* ``operators`` - reusable DataFrame operators (key checks, modes, top-k...).
* ``plans``     - the jobs: loading, views, dashboards, category upkeep.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
