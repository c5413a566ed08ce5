"""rosterlake: workforce analytics as Spark DataFrame jobs.

From raw HR roster exports the library builds a clean, deduplicated roster,
monthly hire / departure / headcount series per organisational segment,
salary and pay-range profiles, forecasts for every segment in one job,
evaluation of delivered flight-risk scores, and an attrition model with
calibration, scoring and Shapley-value explanations.

Layout:

* ``functions``  column expressions (parsers, classifiers, formatting)
* ``sources``    table loading, CSV read/export, versioned table writes
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs ``(spark, tables_dir, **params) -> DataFrame``
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
