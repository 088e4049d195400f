"""Both halves of the system from first input to last output.

The historical half replays ticket files over the history topic into the document
collection and reports on it. The live half publishes patrol observations, archives
them, routes the alerts and fills the dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.sql_parts import DECODED_MESSAGES
from curbwatch.operators.observations import DRONE_MESSAGE_PUBLISH_SQL, publish_drone_messages
from curbwatch.operators.reports import VIOLATION_REPORTS_SQL, violation_reports
from curbwatch.plans.history import HISTORY_SOURCES_UNION_SQL
from curbwatch.session import new_work_dir, read_table
from curbwatch.sources.documents import load_history_documents
from curbwatch.sources.ticket_files import ticket_line_records, write_topic_records
from curbwatch.streaming import drone_stream
from curbwatch.streaming.history_stream import start_document_store
from curbwatch.streaming.loads import read_stored
from curbwatch.streaming.topics import drain, read_topic_stream

FEED_SCHEMA = "drone_id string, message_type string, minute_stamp string, image_id string, location string"


def replay_to_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the ticket files into the document collection; report on all its documents."""
    work = new_work_dir(spark, "replay-to-reports")
    lines = read_table(spark, tables_dir, "ticket_csv_lines")
    write_topic_records(ticket_line_records(lines), f"{work}/topic")
    drain(start_document_store(spark, f"{work}/topic", f"{work}/documents", f"{work}/checkpoint"))
    added = spark.read.schema("doc_id string, body string").parquet(f"{work}/documents").select("doc_id", "body")
    collection = read_table(spark, tables_dir, "history_docs").select("doc_id", "body").unionByName(added)
    return violation_reports(load_history_documents(collection))


def start_dashboard(spark: SparkSession, topic: str, work: str) -> None:
    """Bring the archive, the alert topic, the feed and the counters up to date with ``topic``.

    Each part keeps its own checkpoint under ``work``, so calling this again takes only
    what has arrived since.
    """
    messages = read_topic_stream(spark, topic)
    drain(
        drone_stream.start_message_archive(messages, f"{work}/archive", f"{work}/archive-checkpoint"),
        drone_stream.start_alert_routing(messages, f"{work}/alerts", f"{work}/alerts-checkpoint"),
    )
    alerts = drone_stream.read_alert_topic_stream(spark, f"{work}/alerts")
    drain(
        drone_stream.start_alert_feed(alerts, f"{work}/feed", f"{work}/feed-checkpoint"),
        drone_stream.start_alert_counts(alerts, f"{work}/counts", f"{work}/counts-checkpoint"),
    )


def patrol_to_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all patrol observations and return the dashboard's feed once they are through."""
    work = new_work_dir(spark, "patrol-to-dashboard")
    publish_drone_messages(read_table(spark, tables_dir, "patrol_observations"), f"{work}/topic")
    start_dashboard(spark, f"{work}/topic", work)
    return read_stored(spark, f"{work}/feed", FEED_SCHEMA)


REPLAY_TO_REPORTS_SQL = f"WITH parking_tickets AS ({HISTORY_SOURCES_UNION_SQL}) {VIOLATION_REPORTS_SQL}"

PATROL_TO_DASHBOARD_SQL = f"""
WITH drone_messages AS (
  SELECT 'drones' AS topic, 0 AS topic_part, obs_id AS msg_offset, key, NULL AS received_at, value
  FROM ({DRONE_MESSAGE_PUBLISH_SQL}))
SELECT drone_id, message_type, minute_stamp, image_id, location FROM {DECODED_MESSAGES}
WHERE split_part(raw_value, ',', 1) IN ('imageNotClear', 'lowBattery')
"""
