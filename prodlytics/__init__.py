"""Product analytics and experimentation on Spark.

The package is organised by layer:

- ``functions``: column expressions (calendar keys, rounding, name normalisation,
  distribution functions for p-values).
- ``sources``: table loading with fixed schemas, cleaning ingests and range-replacing sinks.
- ``operators``: reusable DataFrame operators (profiling, exact ranks and percentiles,
  binning, correlation, cohorts, funnels, hypothesis tests, models).
- ``plans``: the analytical jobs of each product domain, each a function of
  ``(spark, data_dir, ...)`` returning a DataFrame.
- ``streaming``: Structured Streaming versions of the feed ingest and rollups.
"""

__version__ = "0.1.0"
