"""History loading from files and documents: reference SQL, round trips and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbwatch.plans import history
from curbwatch.schema import HISTORY_COLUMNS, TICKET_COLUMNS
from curbwatch.sources import documents, ticket_files
from tests.oracle import assert_same, spark_rows

CASES = {
    "ticket_history_load": (history.ticket_history_load_job, ticket_files.TICKET_HISTORY_LOAD_SQL),
    "ticket_csv_rejects": (history.ticket_csv_rejects_job, ticket_files.TICKET_CSV_REJECTS_SQL),
    "history_document_load": (history.history_document_load_job, documents.HISTORY_DOCUMENT_LOAD_SQL),
    "history_doc_schema_drift": (history.history_doc_schema_drift_job, documents.HISTORY_DOC_SCHEMA_DRIFT_SQL),
    "history_sources_union": (history.history_sources_union_job, history.HISTORY_SOURCES_UNION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, folder):
    job, sql = CASES[name]
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), sql, tables)


def test_history_load_counts_every_non_empty_data_line(spark, data_dir):
    tables = f"{data_dir}/odd"
    lines = spark.read.parquet(f"{tables}/ticket_csv_lines.parquet")
    expected = lines.where((F.col("line_no") >= 2) & (F.col("line") != "")).count()
    assert history.ticket_history_load_job(spark, tables).count() == expected


def test_history_load_rerun_replaces_years(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/odd/ticket_csv_lines.parquet")
    first = spark_rows(history.load_ticket_lines(spark, lines, scratch))
    second = spark_rows(history.load_ticket_lines(spark, lines, scratch))
    assert first == second


def test_document_export_round_trips(spark, data_dir):
    tickets = spark.read.parquet(f"{data_dir}/odd/parking_tickets.parquet")
    exported = documents.export_history_documents(tickets).withColumn("doc_id", F.lit("x"))
    back = documents.load_history_documents(exported).select(*TICKET_COLUMNS)
    assert spark_rows(back) == spark_rows(tickets.select(*TICKET_COLUMNS))


def test_document_export_omits_null_fields(spark):
    # Made-up ticket with most fields empty.
    row = {name: None for name in HISTORY_COLUMNS}
    row.update(summons_number=8000000001, plate_id="ABC1234", fiscal_year=2015, street_code1=7)
    df = spark.createDataFrame([row], schema=history_schema())
    body = documents.export_history_documents(df).first()["body"]
    assert body == '{"Summons Number":8000000001,"Plate ID":"ABC1234","Street Code1":7}'


def history_schema():
    from curbwatch.schema import HISTORY_SCHEMA

    return HISTORY_SCHEMA


def test_document_load_types_fields(spark):
    # Made-up documents: integers as strings, a float, an extra key, a missing field.
    docs = spark.createDataFrame(
        [
            ("a", '{"Summons Number": "8000000002", "Violation Precinct": 14, "Note": "x"}'),
            ("b", '{"Summons Number": 8000000003, "Violation Precinct": 14.0, "Violation Code": 21}'),
            ("c", '{"Summons Number": " 8000000004", "Plate ID": "caf\\u00e9"}'),
        ],
        "doc_id string, body string",
    )
    rows = {
        r["doc_id"]: r
        for r in documents.load_history_documents(docs).select(
            "doc_id", "summons_number", "violation_precinct", "violation_code", "plate_id"
        ).collect()
    }
    assert rows["a"]["summons_number"] == 8000000002 and rows["a"]["violation_precinct"] == 14
    assert rows["b"]["violation_precinct"] is None and rows["b"]["violation_code"] == "21"
    assert rows["c"]["summons_number"] is None and rows["c"]["plate_id"] == "café"


def test_csv_line_parsing_edge_cases(spark):
    # Made-up lines: quoted comma, doubled quote, short row, bad integer, trailing blanks.
    fields = ["8000000005", "P1", "NY"] + [""] * 48
    quoted = list(fields)
    quoted[24] = '"Main St, [N]"'
    quoted[39] = '"say ""hi"""'
    bad_int = list(fields)
    bad_int[0] = "8000000007"
    bad_int[14] = "x"
    blanks = list(fields)
    blanks[0] = "8000000008"
    lines = [
        ("fy2015/a.csv", 1, "header"),
        ("fy2015/a.csv", 2, ",".join(quoted)),
        ("fy2015/a.csv", 3, "8000000006,P2"),
        ("fy2015/a.csv", 4, ",".join(bad_int)),
        ("fy2015/a.csv", 5, ""),
        ("fy2015/a.csv", 6, ",".join(blanks) + "  "),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    out = ticket_files.parse_ticket_lines(df).orderBy("summons_number").collect()
    assert len(out) == 4
    assert out[0]["street_name"] == "Main St, [N]" and out[0]["violation_description"] == 'say "hi"'
    assert out[1]["plate_id"] == "P2" and out[1]["registration_state"] is None
    assert out[2]["violation_precinct"] is None and out[2]["summons_number"] == 8000000007
    assert out[3]["nta"] == "  "
    assert out[0]["fiscal_year"] == 2015
    rejects = {r["line_no"]: r["reason"] for r in ticket_files.ticket_line_rejects(df).collect()}
    assert rejects == {3: "field_count", 4: "bad_integer", 5: "empty"}


def test_json_field_types_tell_integers_from_floats(spark):
    # Made-up document bodies covering every JSON kind.
    docs = spark.createDataFrame(
        [
            ("a", '{"x": 1, "y": 1.0, "z": 1e5, "w": "1", "v": null, "u": [1], "s": {"a": 1}, "b": true}'),
            ("b", '{"x": "2", "big": 123456789012345678901234, "n": -3}'),
        ],
        "doc_id string, body string",
    )
    got = sorted(tuple(r) for r in documents.json_field_types(docs).collect())
    assert got == [
        ("b", "boolean", 1), ("big", "integer", 1), ("n", "integer", 1), ("s", "object", 1),
        ("u", "array", 1), ("v", "null", 1), ("w", "string", 1), ("x", "integer", 1),
        ("x", "string", 1), ("y", "float", 1), ("z", "float", 1),
    ]


def test_year_replace_with_empty_reload_empties_the_year(spark, data_dir, scratch):
    tickets = spark.read.parquet(f"{data_dir}/odd/parking_tickets.parquet")
    target = f"{scratch}/history"
    ticket_files.write_history(tickets, target)
    empty = tickets.where(F.lit(False))
    ticket_files.replace_history_year(empty, target, 2015)
    ticket_files.replace_history_year(empty, target, 2015)
    after = history.read_history_table(spark, target)
    assert after.where(F.col("fiscal_year") == 2015).count() == 0
    others = tickets.where(F.col("fiscal_year") != 2015)
    assert spark_rows(after) == spark_rows(others)
