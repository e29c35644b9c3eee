"""Jobs and reports over a directory of input tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that depend on the week also take ``run``,
and jobs that write tables take ``out``, which defaults to a new directory under ``spark.checkpoint.dir``. A ``.sql``
file of the same name provides an independent reference implementation for the tests.
"""
