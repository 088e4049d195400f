"""Merkle manifest of a dataset: one root digest vouches for every row.

Each row's digest is a leaf. The leaves of a tree (a language, say) stand in order; runs
of ``fanout`` neighbours are hashed into a parent, level by level, and the trees' own
roots are leaves of one last tree. Whoever knows the root can check a single row from
its proof, the siblings on its way up, without the other rows.

A parent keeps a copy of its hash state from before each child. Checking a changed row
resumes that state with the new digest and the siblings to its right; those to the left
are never hashed again. States cannot leave their process, so ancestors above a block are
handed down as siblings, and the block's task restores each state once for all its rows.

Blocks of neighbouring leaves are hashed in one task, then blocks of their digests, so no
task's work grows with the dataset, and lost machines cost a block.

Defined results: a missing value differs from an empty one; repeated rows are leaves of
their own; rows that share the ordering column, or lack it (first), stand in the order of
their digests; an empty table gives an empty manifest. Texts are hashed whole, however long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.session import new_work_dir

FANOUT = 2
# Leaves that one task hashes together, at most.
BLOCK = 1024

NODES = "tree string, place bigint, size bigint, leaf string"
PATHS = "tree string, place bigint, subroot string, root string, left array<string>, right array<string>"


def digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length, as lower-case hexadecimal digits."""
    texts = (value.cast("string") for value in values)
    parts = (F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)
    return F.sha2(F.concat(*parts), 256)


def stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with each one's ``place`` in its ``tree`` and the tree's ``size``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_tree, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = batch.column("tree").to_pandas()
            ranks = trees.groupby(trees, sort=False).cumcount() + (trees == open_tree) * seen
            open_tree, seen = trees.iloc[-1], int(ranks.iloc[-1]) + 1
            columns = [*batch.columns, pa.array([part] * batch.num_rows, pa.int32()), pa.array(ranks, pa.int64())]
            yield pa.record_batch(columns, names=[*batch.schema.names, "part", "rank"])

    fields = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranked = stored(ordered.mapInArrow(counted, f"{fields}, part int, rank bigint"), "ranked")
    # One row per tree and partition.
    counts = ranked.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("start"), F.sum("n").over(tree).alias("size"))
    return ranked.join(starts, ["tree", "part"]).withColumn("place", F.col("rank") + F.col("start")).drop("part", "rank", "start")


def block_width(fanout: int) -> int:
    """Leaves of a block: the largest power of ``fanout`` within ``BLOCK``."""
    width = fanout
    while width * fanout <= BLOCK:
        width *= fanout
    return width


def hashed_up(leaves: list[str], size: int, fanout: int) -> tuple[str, list[list[tuple]]]:
    """The digest over a block of a tree with ``size`` leaves, and its levels.

    A level has, for each node, its parent's hash state before it and its siblings on both sides.
    """
    nodes, levels, width = leaves, [], block_width(fanout)
    while size > 1 and width > 1:
        slots, parents = [], []
        for start in range(0, len(nodes), fanout):
            state, run = hashlib.sha256(), nodes[start : start + fanout]
            for i, node in enumerate(run):
                slots.append((state.copy(), "".join(run[:i]), "".join(run[i + 1 :])))
                state.update(node.encode())
            parents.append(state.hexdigest())
        levels.append(slots)
        nodes, size, width = parents, -(-size // fanout), width // fanout
    return nodes[0], levels


def way_up(levels: list[list[tuple]], place: int, fanout: int) -> list[tuple]:
    """What ``hashed_up`` keeps for each of a leaf's ancestors in its block."""
    out = []
    for slots in levels:
        out.append(slots[place])
        place //= fanout
    return out


def folded(leaf: str, ancestors: list[tuple]) -> str:
    """The root that follows from a leaf, resuming each ancestor's state."""
    for state, _, right in ancestors:
        resumed = state.copy()
        resumed.update((leaf + right).encode())
        leaf = resumed.hexdigest()
    return leaf


def with_paths(
    nodes: DataFrame, crown: Callable[[DataFrame], DataFrame], fanout: int,
    describe: Callable[[pa.Table, list[list[tuple]], dict], list[list]], schema: str,
) -> DataFrame:
    """What ``describe`` makes of each block of ``nodes``, its levels and the path above it.

    ``crown`` gives the paths of the trees' own roots.
    """
    width = block_width(fanout)
    block = F.floor(F.col("place") / width).cast("bigint")

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        found, _ = hashed_up(table["leaf"].to_pylist(), size, fanout)
        row = {"tree": table["tree"][0].as_py(), "place": table["place"][0].as_py() // width, "size": -(-size // width), "leaf": found}
        return pa.Table.from_pylist([row])

    names = [column.split()[0] for column in schema.split(", ")]

    def described(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        _, levels = hashed_up(table["leaf"].to_pylist(), table["size"][0].as_py(), fanout)
        return pa.table(dict(zip(names, describe(table, levels, above.to_pylist()[0]))))

    tops = stored(nodes.select("tree", "place", "size", "leaf").groupBy("tree", block).applyInArrow(top, NODES), "tops")
    if tops.where("size > 1").isEmpty():
        above = crown(tops)
    else:
        above = with_paths(tops, crown, fanout, paths(fanout), PATHS)
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "place")).applyInArrow(described, schema)


def paths(fanout: int) -> Callable[[pa.Table, list[list[tuple]], dict], list[list]]:
    """Hands each node of a block its siblings, level by level up to the root."""

    def describe(table: pa.Table, levels: list[list[tuple]], above: dict) -> list[list]:
        ways = [way_up(levels, place, fanout) for place in range(table.num_rows)]
        left = pa.array([[way[1] for way in up] + above["left"] for up in ways], pa.list_(pa.string()))
        right = pa.array([[way[2] for way in up] + above["right"] for up in ways], pa.list_(pa.string()))
        roots = ([above[name]] * table.num_rows for name in ("subroot", "root"))
        return [table["tree"], table["place"], *roots, left, right]

    return describe


def manifest(
    docs: DataFrame, leaf: Column, received: Column | None = None, tree: str = "lang", order: str = "doc_id", fanout: int = FANOUT
) -> DataFrame:
    """The manifest entry of every row, and the root that follows from the row as received.

    ``leaf`` and ``received`` are digests of the row as recorded and as received (the same
    by default). Columns: ``order``, ``leaf``, ``subroot`` of its tree, ``root``, ``proof``
    (siblings from the leaf up to the root, joined per level) and ``folded_root``, which
    equals ``root`` only if the row is unchanged. Trees stand in the order of ``tree``'s
    bytes, a missing value first.
    """
    kind = dict(docs.dtypes)[order]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = docs.select(name.alias("tree"), F.col(order).alias("order"), leaf.alias("leaf"), (leaf if received is None else received).alias("received"))

    def root(tops: DataFrame) -> DataFrame:
        nothing = F.array().cast("array<string>")
        return tops.select("tree", "place", F.col("leaf").alias("subroot"), F.col("leaf").alias("root"), nothing.alias("left"), nothing.alias("right"))

    def over_trees(subroots: DataFrame) -> DataFrame:
        members = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "leaf"), "member")
        found = stored(with_paths(members, root, fanout, paths(fanout), PATHS), "tree-paths").drop("tree", "subroot")
        return members.join(found, "place").select(
            F.col("member").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("leaf").alias("subroot"), "root", "left", "right"
        )

    def entries(table: pa.Table, levels: list[list[tuple]], above: dict) -> list[list]:
        higher = [(hashlib.sha256(left.encode()), left, right) for left, right in zip(above["left"], above["right"])]
        ways = [way_up(levels, place, fanout) + higher for place in range(table.num_rows)]
        proofs = pa.array([[left + right for _, left, right in way] for way in ways], pa.list_(pa.string()))
        roots = [folded(received, way) for received, way in zip(table["received"].to_pylist(), ways)]
        return [table["order"], table["leaf"], [above["subroot"]] * len(ways), [above["root"]] * len(ways), proofs, roots]

    schema = f"order {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string"
    leaves = numbered(stored(rows, "leaves"), "order", "leaf")
    return with_paths(leaves, over_trees, fanout, entries, schema).withColumnRenamed("order", order)
