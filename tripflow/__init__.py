"""tripflow: a PySpark lakehouse for city taxi demand.

Raw trip, zone, weather and air-quality landing files are validated,
quarantined, de-duplicated and upserted into keyed tables; the trip table is
enriched into one wide "gold" table that feeds analytical queries, stored
summary tables, run monitoring and an hourly demand model.

Every operator is a DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst can prune, push down and code-generate
the whole plan.  Jobs that take ``(spark, data_dir)`` read the raw tables
from ``data_dir`` and compose those operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
