"""txwatch: payment-transaction monitoring on Spark.

Transactions arrive as JSON messages. txwatch parses and validates them, lands
them in a duplicate-free ledger, raises HIGH_VALUE and IMPOSSIBLE_TRAVEL
alerts, copies clean transactions to a validated table, reconciles the three
tables and reports on risk. Every operator is a function over DataFrames built
from Spark expressions, so the same rules run in batch and in Structured
Streaming.

Layout:

* ``txwatch.schemas``     -- fixed schemas of the wire format and the tables
* ``txwatch.functions``   -- column expressions (time, JSON, rounding, ids)
* ``txwatch.sources``     -- table, stream and file readers and writers
* ``txwatch.operators``   -- ingest, fraud rules, joins, reports, audits
* ``txwatch.streaming``   -- Structured Streaming jobs
* ``txwatch.plans``       -- runnable jobs of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
