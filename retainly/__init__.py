"""Spark-native analytics for subscriber attrition and instalment loans.

Subpackages:

* ``sources``   -- declared schemas, table readers and writers, CSV exports.
* ``functions`` -- column expressions (parsing, recoding, bucketing, money).
* ``operators`` -- reusable DataFrame building blocks (skew-safe running
  totals, per-key aggregation, day calendars, distribution statistics).
* ``plans``     -- the analyses themselves, one job per report.
* ``streaming`` -- incremental versions of the payment jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
