"""shapetally: annotation-workflow reporting on Apache Spark.

Per project, reporting day, task and shape type, the reports count the
submissions that belong to their task's current round and the shapes those
submissions hold.  Everything is expressed with DataFrames and Spark SQL so
Catalyst plans the scans, joins and aggregations and the same code runs on a
laptop or a large cluster.

Layout:

* ``sources``   -- typed table scans, JDBC pulls, parameterised SQL
* ``functions`` -- column expressions (reporting day, fingerprints, ...)
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, joins,
  fan-out-safe aggregation, ordering, calendars)
* ``plans``     -- the reports, audits and request checks built from them
* ``sinks``     -- append, overwrite, per-day replacement and JSON inserts
* ``streaming`` -- request-driven and intake streams
* ``jobs``      -- entry points that read a folder of source tables
  (also runnable as ``python -m shapetally JOB SOURCE_DIR``)
* ``expected_sql`` -- each entry point's result stated as plain SQL, for tests
"""

__version__ = "0.1.0"
