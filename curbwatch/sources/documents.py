"""The ticket history as stored JSON documents: load, export and schema review.

Each document is one JSON object keyed by the original ticket field names
(``Summons Number``, ``Plate ID``, ...). Documents drift: fields go missing,
integers arrive as strings, extra keys appear. Loading therefore uses one fixed
schema for every document instead of inferring one per file, and
:func:`json_field_types` reports how each field's JSON type actually varies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbwatch.functions.columns import decimal_integer
from curbwatch.schema import TICKET_FIELDS
from curbwatch.sources.inferred import fields_of

# Every field is first read as JSON text (strings unescaped, other values as
# their JSON text), so that numbers stored as strings can still be typed.
_RAW_DOCUMENT_SCHEMA = T.StructType(
    [T.StructField(original, T.StringType(), True) for original, _, _ in TICKET_FIELDS]
)


def document_columns(body: Column | str) -> list[Column]:
    """The 51 typed ticket columns of a history document body.

    Keys match the original names exactly and case-sensitively; absent keys
    and JSON null give NULL; other keys are dropped. Integer columns take a JSON
    integer or a string holding only a decimal integer in range, else NULL.
    Text columns take a JSON string as is and a JSON number as its text.
    """
    c = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(c, _RAW_DOCUMENT_SCHEMA, {"mode": "PERMISSIVE"})
    out = []
    for original, name, kind in TICKET_FIELDS:
        raw = parsed.getField(original)
        value = raw if kind == "string" else decimal_integer(raw, kind)
        out.append(value.alias(name))
    return out


def read_history_documents(spark: SparkSession, source: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Stored history documents as ``(doc_id, body)`` from any Spark data source.

    A Parquet or JSON table with ``doc_id`` and ``body`` columns is read as is;
    a document-database connector named by ``fmt`` is passed its ``options``
    and must expose the same two columns (for example through its pipeline
    option that renders each document as JSON text).
    """
    return spark.read.format(fmt).options(**options).load(source).select("doc_id", "body")


def load_history_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the 51 ticket columns of every document; no fiscal year."""
    return docs.select("doc_id", *document_columns("body"))


def export_history_documents(history: DataFrame) -> DataFrame:
    """One JSON document per history row, keyed by the original field names.

    Integer columns become JSON numbers, text JSON strings; NULL columns are
    left out. Repeated rows give repeated documents.
    """
    body = F.to_json(F.struct(*[F.col(name).alias(original) for original, name, _ in TICKET_FIELDS]))
    return history.select("summons_number", "fiscal_year", body.alias("body"))


def write_documents(documents: DataFrame, target: str, fmt: str = "text", **options: str) -> None:
    """Store document bodies: JSON Lines files by default, partitioned by fiscal year.

    Any other Spark data source (for example a document-database connector) can
    be named with ``fmt`` and its ``options``.
    """
    if fmt == "text":
        documents.select("body", "fiscal_year").write.mode("overwrite").partitionBy(
            "fiscal_year"
        ).text(target)
    else:
        documents.write.format(fmt).options(**options).mode("append").save(target)


def read_exported_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents stored as JSON Lines by :func:`write_documents`, with their summons number."""
    number = F.get_json_object("value", f"$['{TICKET_FIELDS[0][0]}']").cast("bigint")
    lines = spark.read.text(source)
    if "fiscal_year" not in lines.columns:  # nothing is stored yet
        lines = lines.withColumn("fiscal_year", F.lit(None))
    lines = lines.withColumn("fiscal_year", F.col("fiscal_year").cast("int"))
    return lines.select(number.alias("summons_number"), "fiscal_year", F.col("value").alias("body"))


def json_type_of(value: str | None) -> str:
    """The JSON type of a value as written."""
    if value is None:
        return "null"
    by_start = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean"}
    return by_start.get(value[0]) or ("float" if set(value) & set(".eE") else "integer")


def json_field_types(docs: DataFrame) -> DataFrame:
    """How many documents hold each top-level field with each JSON type.

    Every body is parsed once. A field that a document repeats counts by its last value;
    bodies that are no JSON object have no fields.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for body in batch.column(0).to_pylist():
                counts.update((field, json_type_of(value)) for field, value in fields_of(body).items())
        columns = [[f for f, _ in counts], [t for _, t in counts], list(counts.values())]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=names)

    names = ["field", "json_type", "doc_count"]
    found = docs.select("body").mapInArrow(counted, "field string, json_type string, doc_count bigint")
    return found.groupBy("field", "json_type").agg(F.sum("doc_count").alias("doc_count"))


def _document_field_sql(original: str, kind: str) -> str:
    path = '$."' + original + '"'
    text = f"json_extract_string(body, '{path}')"
    raw = f"CAST(json_extract(body, '{path}') AS VARCHAR)"
    kind_of = f"json_type(body, '{path}')"
    if kind == "string":
        return f"CASE WHEN {kind_of} = 'VARCHAR' THEN {text} WHEN {kind_of} <> 'NULL' THEN {raw} END"
    sql_type = "BIGINT" if kind == "bigint" else "INTEGER"
    return (
        f"CASE WHEN {kind_of} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS {sql_type}) "
        f"WHEN {kind_of} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({text} AS {sql_type}) END"
    )


HISTORY_DOCUMENT_LOAD_SQL = (
    "SELECT doc_id, "
    + ", ".join(f"{_document_field_sql(o, k)} AS {n}" for o, n, k in TICKET_FIELDS)
    + " FROM history_docs"
)

HISTORY_DOC_SCHEMA_DRIFT_SQL = """
SELECT key AS field,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                 WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                 WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE lower(type) END
         AS json_type,
       count(*) AS doc_count
FROM history_docs, json_each(body)
GROUP BY ALL
"""
