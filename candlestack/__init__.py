"""candlestack: one-minute price bars to daily bars with moving averages, on Spark.

The library keeps one long table of one-minute OHLCV bars for every instrument,
cleans it, rolls it up to daily bars with simple and exponential moving averages,
plans and applies incremental loads of vendor responses, and reports data-quality
problems.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst plans the work and it runs on any cluster.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "jobs"]
