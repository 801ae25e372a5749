"""Jobs take a SparkSession and a source, read tables, apply operators and return the result.

Jobs that write data accept an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. Resumable jobs continue from the state stored in ``output``.

``sql/`` holds reference queries that define the expected result of each deterministic job.
"""
