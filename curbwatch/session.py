"""Session settings, table access and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or sink folders put them
under the session's ``spark.checkpoint.dir``, the shared folder a cluster names
for this purpose. Only a local session without that setting gets a private
folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbwatch.schema import HISTORY_SCHEMA, TOPIC_RECORD_SCHEMA

# Settings this library relies on: adaptive execution (runtime coalescing of
# shuffle partitions, skew-join splitting, sort-merge to broadcast conversion
# from measured sizes) and a zone-free wall clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Has Spark (4.1 and later) delete a query's shuffle files when it ends, not when its plan is garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "curbwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. A local session without one gets a new
    private folder, recorded in the session so later calls share it.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if root:
        root = root.rstrip("/")
        if not context_dir:
            # Set on the session after start-up: checkpoint() needs it on the context too.
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="curbwatch-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root, unique to one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_work_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder like ``new_work_dir``, deleted when the block ends."""
    folder = new_work_dir(spark, purpose)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_and_free(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet, have Spark delete the shuffle files of that at once, and read the folder."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode(mode).parquet(path)
    finally:
        conf.unset(FREE_SHUFFLES) if before is None else conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket history table (51 ticket columns plus ``fiscal_year``)."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path(tables_dir, "parking_tickets"))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drone topic as delivered records (key, value, topic, part, offset, arrival)."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table_path(tables_dir, "drone_messages"))
