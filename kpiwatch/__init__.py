"""kpiwatch: product KPI reporting and metric anomaly alerting on Spark.

The library turns raw feed and messenger event logs into daily KPI tables,
segment shares, 15-minute metric series, seasonal anomaly scores and outbox
notifications. Every operator takes and returns Spark DataFrames, so the work
runs distributed and is planned by Catalyst.
"""

__version__ = "0.1.0"
