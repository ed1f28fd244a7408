"""Runnable jobs.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  Jobs that write keep their output
in a fresh folder on the shared storage named by ``spark.checkpoint.dir`` and
return what they wrote, read back.

Where a job's result can be stated in SQL, the module holds that SQL as a
constant named ``<JOB>_SQL``: DuckDB SQL over views named after the tables,
used by the tests as an independent statement of the result.
"""
