"""cadenza: Spark jobs for music catalogue and listening analytics.

The package is organised by role:

* ``sources``   - reading raw tables and exports, writing files, tables and databases
* ``functions`` - column expressions (text cleaning, number parsing, dates, rounding)
* ``operators`` - reusable DataFrame -> DataFrame building blocks (dedup, keys, SCD2, checks)
* ``plans``     - the jobs themselves: catalogue marts, listening reports, the warehouse
* ``streaming`` - Structured Streaming versions of the ingest and live reports
"""

__version__ = "0.1.0"
