"""tablestats: statistical analysis of large flight-record tables on Spark.

The library is a set of functions from DataFrames to DataFrames:

- ``tablestats.sources``: landed text files, Parquet, text sinks and SQL views.
- ``tablestats.functions``: column expressions (line fields, validity checks,
  route labels, regression design columns).
- ``tablestats.operators``: cleaning, grouped summaries, regression and the
  caller-function extension points.
- ``tablestats.plans``: the named analyses over the flight tables, each a
  function of ``(spark, data_dir)``.
- ``tablestats.streaming``: the same analyses kept up to date as files land.
"""

__version__ = "0.1.0"
