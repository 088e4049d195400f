"""Streaming loads into the ticket history table.

Two feeds reach the history: the history topic, on which each yearly file is
replayed line by line (keyed by the line's ordinal), and a watched folder where
new yearly files arrive. Both parse lines with the fixed 51-column schema and
append to a history table partitioned by ``fiscal_year`` and ``load_batch``.

Every micro-batch is written with partition overwrite into its own
``load_batch`` partition, named after the stream and the batch id (see ``loads``). A batch that
is replayed after a failure therefore replaces its own earlier output, and the
source checkpoint ensures no record or file is applied by two batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbwatch.functions.columns import once_per_row
from curbwatch.functions.csvline import parsed_line, typed_fields
from curbwatch.schema import HISTORY_COLUMNS, TICKET_FIELDS
from curbwatch.sources.documents import export_history_documents
from curbwatch.sources.ticket_files import number_file_lines, parse_ticket_lines
from curbwatch.streaming.loads import load_name, read_stored, write_load

HISTORY_DDL = ", ".join([*(f"{name} {kind}" for _, name, kind in TICKET_FIELDS), "fiscal_year int"])
TOPIC_RECORD = "key string, value string"
LINE_TABLE = "file_name string, line_no bigint, line string"


def read_loaded_history(spark: SparkSession, target: str) -> DataFrame:
    """The history rows loaded by the streams, without the load partition."""
    return read_stored(spark, target, HISTORY_DDL)


def start_history_topic_load(
    spark: SparkSession,
    topic: str,
    fiscal_year: int,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Consume one fiscal year's history topic and append its parsed tickets.

    The records carry only key and value, so the year is a parameter. Records
    with an empty value give no row; the key is not kept.
    """
    records = spark.readStream.schema(TOPIC_RECORD).parquet(topic)
    data = records.where(F.col("value") != "")
    rows = once_per_row(data, "_fields", parsed_line("value")).select(
        *typed_fields(F.col("_fields")), F.lit(int(fiscal_year)).alias("fiscal_year")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load = load_name(spark, checkpoint, batch_id)
        write_load(batch.select(*HISTORY_COLUMNS), target, load, "fiscal_year")

    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write_batch).start()


def start_document_store(
    spark: SparkSession, topic: str, collection: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Add each history record with a non-empty value to a document collection.

    Documents hold the ticket's fields under their original names. A repeated line is a
    further document; a batch repeated after a failure replaces its own documents.
    """
    records = spark.readStream.schema(TOPIC_RECORD).parquet(topic).where(F.col("value") != "")
    tickets = once_per_row(records, "_fields", parsed_line("value")).select(
        *typed_fields(F.col("_fields")), F.lit(None).cast("int").alias("fiscal_year")
    )
    documents = export_history_documents(tickets).select(F.uuid().alias("doc_id"), "body")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_load(batch, collection, load_name(spark, checkpoint, batch_id))

    writer = documents.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write_batch).start()


def start_ticket_file_load(
    spark: SparkSession,
    watch_dir: str,
    target: str,
    checkpoint: str,
    glob: str = "*.csv",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Load each ticket file that arrives in ``watch_dir`` exactly once.

    The text source remembers which files it has taken; a file is never split across
    micro-batches. Lines are numbered within their file to leave out its header, and
    parsed like any ticket line. Keep the checkpoint outside the watched folder.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(watch_dir).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )
    return _load_lines(raw, number_file_lines, target, checkpoint, available_now)


def start_ticket_line_load(
    spark: SparkSession, watch_dir: str, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Load ticket files that arrive in ``watch_dir`` as Parquet line tables, each exactly once."""
    lines = spark.readStream.schema(LINE_TABLE).option("recursiveFileLookup", "true").parquet(watch_dir)
    return _load_lines(lines, lambda batch: batch, target, checkpoint, available_now)


def _load_lines(
    arrived: DataFrame,
    numbered: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load = load_name(batch.sparkSession, checkpoint, batch_id)
        rows = parse_ticket_lines(numbered(batch)).select(*HISTORY_COLUMNS)
        write_load(rows, target, load, "fiscal_year")

    writer = arrived.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write_batch).start()
