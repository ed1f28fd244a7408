"""Stored tables as Parquet locations.

A data folder holds one Parquet location per table (``<dir>/<name>.parquet``).
Jobs that write keep their output in a :class:`TableStore`: one folder per
table under a root on shared storage, optionally layered over read-only seed
locations that hold the table's earlier rows.  Appends add folders; nothing
is rewritten in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch import schemas as S


def table_location(data_dir: str, name: str) -> str:
    """Where table ``name`` lives inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the schema's columns, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, *locations: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; columns outside it are pruned
    from the scan."""
    return conform(spark.read.schema(schema).parquet(*locations), schema)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_location(data_dir, S.MESSAGES), schema=S.MESSAGE_SCHEMA)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_location(data_dir, S.LEDGER), schema=S.LEDGER_SCHEMA)


def read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_location(data_dir, S.ALERTS), schema=S.STORED_ALERT_SCHEMA)


def read_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_location(data_dir, S.VALIDATED), schema=S.LEDGER_SCHEMA)


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    The cluster names it in ``spark.checkpoint.dir`` (or the application set
    the context's checkpoint directory).  Without either a cluster session
    stops with an error, as output would scatter over local disks; in a local
    session txwatch picks a folder under the SQL warehouse and registers it
    as the checkpoint directory, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_txwatch_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` on shared storage."""
    return f"{shared_work_root(spark)}/txwatch/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: what follows reads ``df`` instead of computing it
    again, survives lost executors, and is planned from measured sizes.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass
class TableStore:
    """Tables kept as Parquet folders under ``root``.

    Every append writes a new ``batch=<id>`` folder inside the table's
    folder, so an append never touches earlier files and the rows of one
    append can be read back on their own.  ``seeds`` maps a table name to
    read-only locations holding its earlier rows; a read sees the seeds plus
    everything appended under ``root``.
    """

    spark: SparkSession
    root: str
    seeds: dict[str, list[str]] = field(default_factory=dict)
    _created: set[str] = field(default_factory=set)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create the table's folder with its schema if this store has not
        written it yet, so that reads never fail on a missing path."""
        if name in self._created:
            return
        self.spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.path(name)}/batch=init")
        self._created.add(name)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The seeds and every appended batch.  Each location is scanned on
        its own, as the seeds are plain files and the store's folder holds
        batch folders."""
        self.ensure(name, schema)
        out = read_table(self.spark, self.path(name), schema=schema)
        for seed in self.seeds.get(name, []):
            out = read_table(self.spark, seed, schema=schema).unionByName(out)
        return out

    def append(self, name: str, df: DataFrame, schema: T.StructType, tag: str = "") -> str:
        """Write ``df`` as one new batch of the table; returns its folder.
        A ``tag`` starts the batch folder's name, so :meth:`read_tagged`
        can find the batch again without opening the table's other files."""
        self.ensure(name, schema)
        folder = f"{self.path(name)}/batch={tag}{uuid.uuid4().hex}"
        conform(df, schema).write.mode("errorifexists").parquet(folder)
        return folder

    def has_tagged(self, name: str, schema: T.StructType, tag: str) -> bool:
        """Whether a batch appended with ``tag`` has committed files; lists
        that batch's folders only and runs no job."""
        try:
            return bool(self.spark.read.schema(schema).parquet(f"{self.path(name)}/batch={tag}*").inputFiles())
        except AnalysisException:
            return False

    def read_tagged(self, name: str, schema: T.StructType, tag: str) -> DataFrame:
        """The rows of this store's batches appended with ``tag``.  The tag
        is matched on the folder name, so other batches' files are pruned
        before the scan."""
        self.ensure(name, schema)
        with_batch = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
        rows = self.spark.read.schema(with_batch).parquet(self.path(name))
        return conform(rows.filter(F.col("batch").startswith(tag)), schema)


def seeded_store(spark: SparkSession, data_dir: str, job: str, tables: list[str]) -> TableStore:
    """A fresh store for one job run whose tables start from the data
    folder's tables of the same names."""
    return TableStore(spark, new_run_folder(spark, job), {t: [table_location(data_dir, t)] for t in tables})
