"""feedcheck: validate, reshape and historise logistics data feeds on Spark.

The package is organised by what the code does:

* ``sources``   -- reading the landing-zone tables, files and JDBC sources; versioned sinks.
* ``functions`` -- Column-level building blocks (CSV field splitting, number and date
  tests, rule normalisation, content hashing, checked broadcasts).
* ``operators`` -- DataFrame-in / DataFrame-out operators: routing, dictionary
  resolution, header and value checks, type-2 history, transformations, profiling.
* ``plans``     -- jobs that chain operators and write their results (validation runs,
  accepted-file loads, history replays, transformation runs).
* ``streaming`` -- Structured Streaming versions of the arrival-driven jobs.
* ``queries``   -- one function per named report, each taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
