"""Reading real ticket files: line numbers follow file order across read splits."""

from __future__ import annotations

import os

from curbwatch.sources import ticket_files
from tests.oracle import spark_rows

# Made-up ticket files below use this short header and invented rows.
HEADER = "Summons Number,Plate ID,Registration State"


def _write(folder: str, name: str, lines: list[str]) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def test_keys_restart_per_file_and_skip_headers(spark, scratch):
    files = f"{scratch}/files"
    _write(files, "fy2014/a.csv", [HEADER, "1,A,NY", "2,B,NY", "3,C,NJ"])
    _write(files, "fy2015/b.csv", [HEADER, "4,D,NY", "5,E,PA"])
    _write(files, "fy2016/c.csv", [HEADER])
    records = ticket_files.ticket_line_records(ticket_files.read_ticket_lines(spark, files))
    got = sorted((r.file_name, r.key, r.value, r.fiscal_year) for r in records.collect())
    assert got == [
        ("fy2014/a.csv", "0", "1,A,NY", 2014),
        ("fy2014/a.csv", "1", "2,B,NY", 2014),
        ("fy2014/a.csv", "2", "3,C,NJ", 2014),
        ("fy2015/b.csv", "0", "4,D,NY", 2015),
        ("fy2015/b.csv", "1", "5,E,PA", 2015),
    ]


def test_numbering_survives_many_splits(spark, scratch):
    files = f"{scratch}/big"
    lines = [HEADER] + [f"{8000000000 + i},P{i:06d},NY" for i in range(20000)]
    _write(files, "fy2017/big.csv", lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        numbered = ticket_files.read_ticket_lines(spark, files)
        assert numbered.rdd.getNumPartitions() > 10
        got = numbered.select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.line_no, r.line) for r in got) == list(enumerate(lines, start=1))


def test_line_table_and_files_give_the_same_rows(spark, scratch):
    files = f"{scratch}/files"
    rows = [HEADER, "8000000001,X,NY", "", "8000000002,Y,NJ  "]
    _write(files, "fy2015/one.csv", rows)
    from_files = ticket_files.parse_ticket_lines(ticket_files.read_ticket_lines(spark, files))
    table = spark.createDataFrame(
        [("fy2015/one.csv", i + 1, line) for i, line in enumerate(rows)],
        "file_name string, line_no long, line string",
    )
    assert spark_rows(from_files) == spark_rows(ticket_files.parse_ticket_lines(table))


def test_line_records_match_reference_sql(spark, data_dir):
    from tests.oracle import assert_same

    tables = f"{data_dir}/odd"
    lines = spark.read.parquet(f"{tables}/ticket_csv_lines.parquet")
    assert_same(ticket_files.ticket_line_records(lines), ticket_files.TICKET_LINE_REPLAY_SQL, tables)


def _write_line_table(spark, tables: str, folder: str) -> None:
    """Write a line table back out as its files, lines in order."""
    rows = spark.read.parquet(f"{tables}/ticket_csv_lines.parquet").orderBy("file_name", "line_no").collect()
    by_file: dict[str, list[str]] = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        _write(folder, name, lines)


def test_csv_scan_equals_line_parse(spark, data_dir, scratch):
    files = f"{scratch}/odd-files"
    _write_line_table(spark, f"{data_dir}/odd", files)
    direct = ticket_files.read_ticket_csv(spark, files)
    via_lines = ticket_files.parse_ticket_lines(ticket_files.read_ticket_lines(spark, files))
    assert spark_rows(direct) == spark_rows(via_lines)


def test_union_years_tags_and_keeps_repeats(spark):
    from curbwatch.schema import TICKET_SCHEMA

    one = spark.createDataFrame([{"summons_number": 1}], schema=TICKET_SCHEMA)
    out = ticket_files.union_years({2017: one, 2014: one})
    assert sorted((r.summons_number, r.fiscal_year) for r in out.collect()) == [(1, 2014), (1, 2017)]


def test_report_projection_is_case_sensitive(spark):
    from curbwatch.operators import reports

    df = spark.createDataFrame([(1, 3)], "bin int, plate_id int")
    assert reports.keep_columns_except(df, ["BIN", "nta"]).columns == ["bin", "plate_id"]
    tickets = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/parking_tickets.parquet")
    assert len(reports.report_columns(tickets).columns) == 26
    assert len(reports.domain_columns(tickets).columns) == 25
