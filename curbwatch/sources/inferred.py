"""Loading stored documents without a list of fields.

The documents themselves say which columns there are: one for each top-level key, of the
narrowest type that holds all its values. Types are merged in one aggregate over all
documents, so a field that is odd in a single document out of billions still loads.

Defined results: absent keys and ``null`` are NULL; if a document repeats a key, its last value
counts; a body that is not a JSON object gives a row of NULLs. A key without a name, or that
differs from an earlier one only in case, gets a number behind its column's name, since
Spark tells columns apart without case; the field's metadata holds the key itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbwatch.session import new_work_dir, read_table

COLUMN_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "string": T.StringType()}
ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}
WHITE = re.compile(r"[ \t\n\r]*")
INTEGER = re.compile(r"-?\d{1,19}")


def not_json(_: str) -> None:
    raise ValueError


# Numbers stay text: only their form matters, and text has no limit.
DECODER = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=not_json)


def fields_of(body: str | None) -> dict[str, str | None]:
    """Each top-level key's value as written in the body; None for ``null``. Empty if it is no object."""
    found: dict[str, str | None] = {}
    skip = lambda at: WHITE.match(body, at).end()
    try:
        at = skip(0)
        if body[at] != "{":
            return {}
        at = skip(at + 1)
        while body[at] != "}" or found:
            key, at = DECODER.raw_decode(body, at)
            at = skip(at)
            if not isinstance(key, str) or body[at] != ":":
                return {}
            start = skip(at + 1)
            _, at = DECODER.raw_decode(body, start)
            found[key] = None if body[start] == "n" else body[start:at]
            at = skip(at)
            if body[at] == "}":
                break
            if body[at] != ",":
                return {}
            at = skip(at + 1)
        return found if skip(at + 1) == len(body) else {}
    except (ValueError, IndexError, TypeError, RecursionError):
        return {}


def type_of(value: str) -> str:
    """The narrowest column type for one value as written."""
    if value[0] in '"{[':
        return "string"
    if value[0] in "tf":
        return "boolean"
    return "bigint" if INTEGER.fullmatch(value) and -(2**63) <= int(value) < 2**63 else "double"


def typed(value: str | None, kind: str):
    if value is None:
        return None
    if kind == "string":
        # Half a surrogate pair is no character; it becomes a question mark.
        return json.loads(value).encode("utf-8", "replace").decode() if value[0] == '"' else value
    return value == "true" if kind == "boolean" else float(value) if kind == "double" else int(value)


def infer_schema(docs: DataFrame) -> T.StructType:
    """The columns of all documents (``body``), by key. The driver gets one row per key."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = set()
        for batch in batches:
            for body in batch.column(0).to_pylist():
                pairs.update((key, value and type_of(value)) for key, value in fields_of(body).items())
        yield pa.RecordBatch.from_pylist([{"key": k, "kind": v} for k, v in pairs], pa.schema([("key", pa.string()), ("kind", pa.string())]))

    kinds = docs.select("body").mapInArrow(seen, "key string, kind string").groupBy("key").agg(F.collect_set("kind").alias("kinds"))
    fields, taken = [], set()
    for row in sorted(kinds.collect(), key=lambda row: row.key):
        found = set(row.kinds)
        kind = "double" if found == {"bigint", "double"} else found.pop() if len(found) == 1 else "string"
        name, number = row.key, 1
        while not name or name.lower() in taken:
            number += 1
            name = f"{row.key}_{number}"
        taken.add(name.lower())
        fields.append(T.StructField(name, COLUMN_TYPES[kind], True, {"key": row.key}))
    return T.StructType(fields)


def load_documents(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per document with the columns of ``schema``, as ``infer_schema`` gives it."""
    columns = [(field.name, field.metadata["key"], field.dataType.simpleString()) for field in schema]

    def loaded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [fields_of(body) for body in batch.column(0).to_pylist()]
            arrays = [pa.array([typed(row.get(key), kind) for row in rows], ARROW_TYPES[kind]) for _, key, kind in columns]
            yield pa.record_batch(arrays, names=[name for name, _, _ in columns])

    return docs.select("body").mapInArrow(loaded, schema)


def profile(table: DataFrame, schema: T.StructType) -> DataFrame:
    """``field``, ``column_type``, ``filled`` rows and ``distinct_values`` of every column."""

    def text(field: T.StructField):
        column = F.col("`" + field.name.replace("`", "``") + "`")
        # Adding 0 turns a negative zero into a plain one.
        return (column + F.lit(0.0) if isinstance(field.dataType, T.DoubleType) else column).cast("string")

    cells = [
        F.struct(F.lit(f.metadata["key"]).alias("field"), F.lit(f.dataType.simpleString()).alias("column_type"), text(f).alias("value"))
        for f in schema
    ]
    if not cells:
        return table.sparkSession.createDataFrame([], "field string, column_type string, filled bigint, distinct_values bigint")
    values = table.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.field", "cell.column_type", "cell.value").count()
    filled = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0))
    return values.groupBy("field", "column_type").agg(filled.alias("filled"), F.count("value").alias("distinct_values"))


def history_inferred_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored ticket documents with the columns they show, and profile the table."""
    docs = read_table(spark, tables_dir, "history_docs")
    schema = infer_schema(docs)
    target = new_work_dir(spark, "inferred-history")
    if not schema:
        return profile(docs, schema)
    load_documents(docs, schema).write.parquet(target)
    return profile(spark.read.schema(schema).parquet(target), schema)
