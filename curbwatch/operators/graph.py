"""Connected groups of precincts linked by officers writing tickets across lines.

Precincts are nodes; a ticket whose violation and issuer precincts differ links
the two. Components are found by minimum-label propagation over the distinct
links: every node starts with its own number and repeatedly takes the smallest
label among itself and its neighbours, until no label changes. Each round is a
join and an aggregate; the labels are checkpointed every round so the plan
stays one round deep however many rounds the graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.session import read_history, work_root


def precinct_links(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: every precinct seen, and links in both directions."""
    v, i = F.col("violation_precinct"), F.col("issuer_precinct")
    nodes = (
        tickets.select(v.alias("node")).unionByName(tickets.select(i.alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    pairs = tickets.where(v.isNotNull() & i.isNotNull() & (v != i)).select(
        F.least(v, i).alias("a"), F.greatest(v, i).alias("b")
    ).distinct()
    edges = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node number reachable from each node."""
    work_root(nodes.sparkSession)
    edges = edges.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = edges.join(labels, edges.src == labels.node).select(
            F.col("dst").alias("node"), "label"
        )
        updated = (
            labels.unionByName(offered)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
            .checkpoint()
        )
        changed = (
            updated.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") < F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def precinct_link_components(tickets: DataFrame) -> DataFrame:
    """Per precinct, the smallest precinct number in its linked group."""
    nodes, edges = precinct_links(tickets)
    return connected_components(nodes, edges).select(
        F.col("node").alias("precinct"), "component"
    )


def precinct_link_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return precinct_link_components(read_history(spark, tables_dir))


PRECINCT_LINK_COMPONENTS_SQL = """
WITH RECURSIVE
e AS (SELECT DISTINCT violation_precinct AS a, issuer_precinct AS b FROM parking_tickets
      WHERE violation_precinct IS NOT NULL AND issuer_precinct IS NOT NULL
        AND violation_precinct <> issuer_precinct
      UNION
      SELECT DISTINCT issuer_precinct, violation_precinct FROM parking_tickets
      WHERE violation_precinct IS NOT NULL AND issuer_precinct IS NOT NULL
        AND violation_precinct <> issuer_precinct),
nodes AS (SELECT violation_precinct AS p FROM parking_tickets WHERE violation_precinct IS NOT NULL
          UNION SELECT issuer_precinct FROM parking_tickets WHERE issuer_precinct IS NOT NULL),
reach(p, q) AS (SELECT p, p FROM nodes
                UNION SELECT r.p, e.b FROM reach r JOIN e ON r.q = e.a)
SELECT p AS precinct, min(q) AS component FROM reach GROUP BY p
"""
