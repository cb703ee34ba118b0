"""Batch jobs: each reads its input, chains operators, writes its outputs and returns the result.

A job takes ``(spark, data_dir)``, where ``data_dir`` contains the tables defined in ``riskloom.schema``. Jobs that
write also take an ``output_dir``. Reuse it to resume or update a previous run, or omit it to create a new directory
under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use for expected results.
"""
