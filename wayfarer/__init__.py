"""Check-in mobility analytics and word-list sentiment of geotagged posts on Spark.

Sub-packages:

* ``functions`` - column expressions (times, great-circle distance, tokens).
* ``sources``   - readers with declared schemas and writers for exports.
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - the batch jobs, each ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the running jobs.
"""
