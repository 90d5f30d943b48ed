"""velocast: bike-share dock utilisation and weather analytics on Apache Spark.

The package validates and flattens the station and weather feeds, computes
hourly dock utilisation per city and station joined to the weather, stores
the summaries as date-partitioned tables, profiles the training history and
trains, evaluates and applies a regression forest that predicts utilisation
from weather and time.

Layout:

* ``sources``   -- readers and writers for the landed tables, feed logs,
  archives, the summary store and the training history.
* ``functions`` -- column expressions shared by the operators (rates,
  strict number parsing, JSON type tests, calendar fields).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- the batch jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- the Structured Streaming jobs.
"""

__version__ = "0.1.0"
