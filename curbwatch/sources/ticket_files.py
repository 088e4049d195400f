"""Yearly ticket CSV files: reading, line numbering, parsing and replay.

The files live under one root folder as ``fyYYYY/<name>.csv``, one fiscal year
per folder, each starting with a header line. Two shapes of the same content
are handled:

* the files themselves, read with :func:`read_ticket_lines`, which numbers each
  file's lines in file order even when Spark splits a large file across tasks;
* a line table ``(file_name, line_no, line)``, the landing form of those files.

Every later step (parsing, replay as topic records, rejects) takes the line
table, so both shapes share one code path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.columns import once_per_row
from curbwatch.functions.csvline import (
    bad_integer_field,
    field_count,
    parsed_line,
    typed_fields,
)
from curbwatch.schema import HISTORY_COLUMNS, TICKET_FIELDS

FISCAL_FOLDER_PATTERN = r"(^|/)fy([0-9]{4})/"
TICKET_FIELD_COUNT = len(TICKET_FIELDS)


def fiscal_year_of(file_name: Column | str) -> Column:
    """The fiscal year named by a file's folder: the four digits after ``fy``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, FISCAL_FOLDER_PATTERN, 2).try_cast("int")


def read_ticket_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every physical line of the ticket files under ``folder``, numbered per file.

    Returns ``(file_name, line_no, line)`` with ``file_name`` as
    ``fyYYYY/<name>.csv`` and ``line_no`` counting from 1 in file order.

    Spark may cut one large file into several splits read by different tasks.
    Within a split, ``monotonically_increasing_id`` is consecutive in line order,
    so a line's number is its offset in the split plus the line count of the
    file's earlier splits. The per-split counts form a table with one row per
    split (file size / split size rows), which the join can broadcast; no step
    ever gathers a whole file into one task.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(folder)
    )
    return number_file_lines(raw)


def number_file_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of a text-source DataFrame per file.

    ``raw`` holds ``value`` and either the source's ``_metadata`` or the columns
    ``path`` and ``block_start`` already taken from it (as a stream must).
    """
    located = "path" in raw.columns
    raw = raw.select(
        F.col("value").alias("line"),
        F.col("path") if located else F.col("_metadata.file_path").alias("path"),
        F.col("block_start") if located else F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = (
        raw.groupBy("path", "block_start")
        .agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines"))
        .withColumn("lines_before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
        .select("path", "block_start", "first_id", "lines_before")
    )
    return raw.join(splits, ["path", "block_start"]).select(
        F.substring_index("path", "/", -2).alias("file_name"),
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )


def read_ticket_csv(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Typed history rows of the ticket files under ``folder``, with their fiscal year."""
    return parse_ticket_lines(read_ticket_lines(spark, folder, glob))


def union_years(frames: dict[int, DataFrame]) -> DataFrame:
    """Ticket rows of several yearly scans in one table, each tagged with its fiscal year.

    Rows are matched by column name and repeats are kept.
    """
    tagged = [df.withColumn("fiscal_year", F.lit(int(y))) for y, df in sorted(frames.items())]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out.select(*HISTORY_COLUMNS)


def parse_ticket_lines(lines: DataFrame) -> DataFrame:
    """Typed ticket rows from a line table, tagged with their fiscal year.

    Line 1 of each file (the header) and empty lines give no row. Malformed rows
    are kept, with the affected fields NULL. Repeated lines give repeated rows.
    """
    data = lines.where((F.col("line_no") >= 2) & (F.col("line") != ""))
    parsed = once_per_row(data, "_fields", parsed_line("line"))
    return parsed.select(
        *typed_fields(F.col("_fields")), fiscal_year_of("file_name").alias("fiscal_year")
    )


def ticket_line_records(lines: DataFrame) -> DataFrame:
    """Topic records of the ticket files: every line after the header, keyed by ordinal.

    The key is the line's position among its file's data lines, from ``'0'``;
    the value is the line unchanged. Empty lines are replayed too.
    """
    return lines.where(F.col("line_no") >= 2).select(
        "file_name",
        (F.col("line_no") - 2).cast("string").alias("key"),
        F.col("line").alias("value"),
        fiscal_year_of("file_name").alias("fiscal_year"),
    )


def ticket_line_rejects(lines: DataFrame) -> DataFrame:
    """Data lines that do not parse cleanly, with the first reason that applies.

    Reasons in order: ``empty`` (zero characters), ``field_count`` (not exactly
    51 fields) and ``bad_integer`` (an integer field that is non-empty and not a
    decimal integer in range). The history load still keeps these rows.
    """
    line = F.col("line")
    data = once_per_row(lines.where(F.col("line_no") >= 2), "_fields", parsed_line("line"))
    reason = (
        F.when(line == "", F.lit("empty"))
        .when(field_count(line) != TICKET_FIELD_COUNT, F.lit("field_count"))
        .when(bad_integer_field(F.col("_fields")), F.lit("bad_integer"))
    )
    return data.select("file_name", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def write_history(history: DataFrame, target: str) -> None:
    """Write history rows partitioned by fiscal year, replacing only the years present.

    Dynamic partition overwrite makes a rerun replace the loaded years instead
    of doubling them, and leaves other years untouched.
    """
    (
        history.select(*HISTORY_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fiscal_year")
        .parquet(target)
    )


def replace_history_year(reload: DataFrame, target: str, fiscal_year: int) -> None:
    """Replace one fiscal year of a partitioned history table with ``reload``.

    Only that year's partition folder is overwritten. Rows of ``reload`` from
    other years are ignored; an empty reload leaves the year empty.
    """
    rows = reload.where(F.col("fiscal_year") == fiscal_year).drop("fiscal_year")
    rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/fiscal_year={int(fiscal_year)}")


def write_topic_records(records: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Publish ``(key, value)`` records to a topic: a folder, or a bus via ``fmt='kafka'``."""
    out = records.select("key", "value")
    writer = out.write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)



def _field_sql(index: int, name: str, kind: str) -> str:
    """Reference SQL for field ``index`` (1-based) of the split line list ``f``."""
    raw = f"f[{index}]"
    text = (
        f"CASE WHEN {raw} = '' THEN NULL WHEN starts_with({raw}, '\"') "
        f"THEN replace({raw}[2:-2], '\"\"', '\"') ELSE {raw} END"
    )
    if kind == "string":
        return f"{text} AS {name}"
    sql_type = "BIGINT" if kind == "bigint" else "INTEGER"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({text} AS {sql_type}) END AS {name}"
    )


# Data lines split into fields at commas outside double quotes.
_SPLIT_LINES = """
(SELECT file_name, line_no, line,
        regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f
 FROM ticket_csv_lines WHERE line_no >= 2)
"""

TICKET_HISTORY_LOAD_SQL = (
    "SELECT "
    + ", ".join(_field_sql(i + 1, n, k) for i, (_, n, k) in enumerate(TICKET_FIELDS))
    + ", CAST(regexp_extract(file_name, '(^|/)fy([0-9]{4})/', 2) AS INTEGER) AS fiscal_year"
    + f" FROM {_SPLIT_LINES} WHERE line <> ''"
)

TICKET_LINE_REPLAY_SQL = """
SELECT file_name, CAST(line_no - 2 AS VARCHAR) AS key, line AS value,
       CAST(regexp_extract(file_name, '(^|/)fy([0-9]{4})/', 2) AS INTEGER) AS fiscal_year
FROM ticket_csv_lines WHERE line_no >= 2
"""

_BAD_INTEGER = " OR ".join(
    f"(f[{i + 1}] IS NOT NULL AND f[{i + 1}] <> '' AND "
    f"TRY_CAST(CASE WHEN regexp_full_match(f[{i + 1}], '[+-]?[0-9]+') THEN f[{i + 1}] END AS "
    f"{'BIGINT' if k == 'bigint' else 'INTEGER'}) IS NULL)"
    for i, (_, _, k) in enumerate(TICKET_FIELDS)
    if k != "string"
)

TICKET_CSV_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM (
  SELECT *, CASE WHEN line = '' THEN 'empty'
                 WHEN len(f) <> {TICKET_FIELD_COUNT} THEN 'field_count'
                 WHEN {_BAD_INTEGER} THEN 'bad_integer' END AS reason
  FROM {_SPLIT_LINES})
WHERE reason IS NOT NULL
"""


def replay_ticket_files(
    spark: SparkSession, folder: str, topic: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Replay the ticket files under ``folder`` onto the history topic, keyed by ordinal.

    Lines are numbered per file across read splits; records go to the topic
    folder partitioned by fiscal year (or to a bus with ``fmt='kafka'``).
    Returns the published records with their file and fiscal year.
    """
    return publish_ticket_lines(read_ticket_lines(spark, folder), topic, fmt, **options)


def publish_ticket_lines(lines: DataFrame, topic: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Publish a line table's records on the history topic and return them.

    A topic folder is read back, so the result is what was stored; a bus is not.
    """
    records = ticket_line_records(lines)
    if fmt == "kafka":
        write_topic_records(records, topic, fmt, **options)
        return records
    records.write.mode("append").partitionBy("fiscal_year").format(fmt).save(topic)
    stored = lines.sparkSession.read.schema(records.schema).format(fmt).load(topic)
    return stored.select("file_name", "key", "value", "fiscal_year")
