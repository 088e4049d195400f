"""End-to-end history jobs: yearly files and stored documents into the history table.

Each job reads its inputs from a tables folder, writes what it produces under
the session's work folder (``spark.checkpoint.dir``), and returns the written
table read back, so callers see exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, TICKET_COLUMNS
from curbwatch.session import new_work_dir, read_history, read_table
from curbwatch.sources.documents import (
    export_history_documents,
    json_field_types,
    load_history_documents,
    read_exported_documents,
    read_history_documents,
    write_documents,
)
from curbwatch.sources.ticket_files import (
    TICKET_HISTORY_LOAD_SQL,
    parse_ticket_lines,
    publish_ticket_lines,
    read_ticket_csv,
    replace_history_year,
    ticket_line_rejects,
    write_history,
)
from curbwatch.streaming.history_stream import read_loaded_history, start_ticket_line_load
from curbwatch.streaming.topics import drain

RELOADED_YEAR = 2016


def read_history_table(spark: SparkSession, root: str) -> DataFrame:
    """A history table written partitioned by fiscal year, in history column order."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(root)


def load_ticket_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Parse a ticket line table, write it partitioned by fiscal year and read it back.

    A rerun replaces the years it loads instead of doubling them.
    """
    write_history(parse_ticket_lines(lines), target)
    return read_history_table(spark, target)


def load_ticket_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the yearly ticket files under ``folder`` into the history table at ``target``.

    Each file is read with the fixed 51-column schema, its one header line
    skipped and malformed fields NULL; rows are tagged with the fiscal year of
    their folder and written partitioned by it, replacing only the loaded years.
    """
    write_history(read_ticket_csv(spark, folder), target)
    return read_history_table(spark, target)


def ticket_history_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the yearly ticket files (as their line table) into the history table."""
    lines = read_table(spark, tables_dir, "ticket_csv_lines")
    return load_ticket_lines(spark, lines, new_work_dir(spark, "history"))


def ticket_line_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the yearly ticket files (as their line table) onto the history topic."""
    lines = read_table(spark, tables_dir, "ticket_csv_lines")
    return publish_ticket_lines(lines, f"{new_work_dir(spark, 'replay')}/topic")


def ticket_files_incremental_load_job(spark: SparkSession, tables_dir: str, deliveries: int = 3) -> DataFrame:
    """Deliver the ticket files to a watched folder in several rounds and load each round.

    Every round starts the loading stream again from its checkpoint, as after a stop;
    files already loaded are not loaded again.
    """
    work = new_work_dir(spark, "incremental")
    lines = read_table(spark, tables_dir, "ticket_csv_lines")
    for i in range(deliveries):
        part = lines.where(F.pmod(F.xxhash64("file_name"), F.lit(deliveries)) == i)
        part.write.parquet(f"{work}/watch/delivery-{i}")
        drain(start_ticket_line_load(spark, f"{work}/watch", f"{work}/history", f"{work}/checkpoint"))
    return read_loaded_history(spark, f"{work}/history")


def history_year_replace_job(spark: SparkSession, tables_dir: str, fiscal_year: int = RELOADED_YEAR) -> DataFrame:
    """Store the history partitioned by year, then reload one year from the ticket files."""
    target = f"{new_work_dir(spark, 'year-replace')}/history"
    write_history(read_history(spark, tables_dir), target)
    reload = parse_ticket_lines(read_table(spark, tables_dir, "ticket_csv_lines"))
    replace_history_year(reload, target, fiscal_year)
    return read_history_table(spark, target)


def ticket_csv_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the ticket lines that do not parse cleanly, with their reason."""
    lines = read_table(spark, tables_dir, "ticket_csv_lines")
    target = new_work_dir(spark, "ticket-rejects")
    ticket_line_rejects(lines).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def history_document_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the stored history documents with one schema across all of them."""
    docs = read_history_documents(spark, f"{tables_dir.rstrip('/')}/history_docs.parquet")
    return load_history_documents(docs)


def history_doc_schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count documents per top-level field and JSON type."""
    return json_field_types(read_table(spark, tables_dir, "history_docs"))


def history_document_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history as JSON documents and return what was stored."""
    history = read_table(spark, tables_dir, "parking_tickets")
    documents = export_history_documents(history)
    target = new_work_dir(spark, "history-documents")
    write_documents(documents, target)
    return read_exported_documents(spark, target)


def history_sources_union(files_history: DataFrame, document_history: DataFrame) -> DataFrame:
    """History rows from files and from documents in one table, marked by source.

    Document rows carry no fiscal year. Rows are matched by column name and all
    repeats are kept.
    """
    files = files_history.select(*HISTORY_COLUMNS, F.lit("files").alias("source"))
    documents = document_history.select(
        *TICKET_COLUMNS,
        F.lit(None).cast("int").alias("fiscal_year"),
        F.lit("documents").alias("source"),
    )
    return files.unionByName(documents)


def history_sources_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the file-loaded and the document-loaded history."""
    files = parse_ticket_lines(read_table(spark, tables_dir, "ticket_csv_lines"))
    documents = load_history_documents(read_table(spark, tables_dir, "history_docs"))
    return history_sources_union(files, documents)


def _union_sql() -> str:
    from curbwatch.sources.documents import HISTORY_DOCUMENT_LOAD_SQL

    cols = ", ".join(TICKET_COLUMNS)
    return (
        f"SELECT {cols}, fiscal_year, 'files' AS source FROM ({TICKET_HISTORY_LOAD_SQL}) "
        f"UNION ALL SELECT {cols}, CAST(NULL AS INTEGER), 'documents' "
        f"FROM ({HISTORY_DOCUMENT_LOAD_SQL})"
    )


HISTORY_SOURCES_UNION_SQL = _union_sql()

HISTORY_YEAR_REPLACE_SQL = f"""
SELECT * FROM parking_tickets WHERE fiscal_year <> {RELOADED_YEAR}
UNION ALL
SELECT * FROM ({TICKET_HISTORY_LOAD_SQL}) WHERE fiscal_year = {RELOADED_YEAR}
"""
