"""Token ids as Arrow files of equal-length sequences.

A corpus is one stream of token ids in ascending ``doc_id`` order, each document
closed by an end token. The stream is stored in shards. A shard is an Arrow file
whose batches hold two fixed-size lists per row, ``ids`` and ``mask``, so row ``i``
of a memory-mapped file is found by arithmetic and used without a copy. ``mask``
is false only for the padding behind a shard's last token. A second Arrow file per
shard lists its documents, and a Parquet manifest lists the shards.

Every write attempt of a task uses new file names, and the manifest holds those of
the attempt that succeeded: a task can be repeated on another machine.

Defined results: a missing or empty text is its end token alone; rows that share a
``doc_id``, or lack one (first in order), follow each other by text; an empty table
gives an empty manifest; columns beside ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.llm.tokens import encoder

SEQUENCE_LENGTH = 2048
END_ID = 0
ROWS_PER_BATCH = 512

MANIFEST_SCHEMA = "shard bigint, file string, n_documents bigint, n_tokens bigint"
INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Cuts a stream of ids into rows and writes them batch by batch."""

    def __init__(self, sink, length: int, id_type: str):
        self.length, self.id_type = length, id_type
        self.values = pa.from_numpy_dtype(np.dtype(id_type))
        self.schema = pa.schema(
            [("ids", pa.list_(self.values, length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.id_type))
        self.size += len(ids)
        if self.size >= ROWS_PER_BATCH * self.length:
            stream = np.concatenate(self.waiting)
            whole = len(stream) - len(stream) % (ROWS_PER_BATCH * self.length)
            for start in range(0, whole, ROWS_PER_BATCH * self.length):
                self.write(stream[start : start + ROWS_PER_BATCH * self.length])
            self.waiting, self.size = [stream[whole:]], len(stream) - whole

    def write(self, stream: np.ndarray) -> None:
        padding = -len(stream) % self.length
        ids = np.concatenate([stream, np.zeros(padding, self.id_type)])
        mask = np.arange(len(ids)) < len(stream)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
        ]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self.write(np.concatenate(self.waiting))
        self.file.close()


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE_LENGTH, id_type: str = "uint16"
) -> DataFrame:
    """Write the files under ``folder``, shared by all machines, and return the manifest.

    ``id_type`` must hold the vocabulary's largest id; a smaller type fails the write.
    """
    largest = np.iinfo(id_type).max

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_all = encoder(tokenizer).encode_all
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        start, index, writer = 0, [], None
        with system.open_output_stream(f"{root}/{name}.arrow") as sink:
            writer = SequenceWriter(sink, length, id_type)
            for batch in batches:
                for doc_id, encoded in zip(batch["doc_id"].astype("Int64"), encode_all(batch["text"])):
                    ids = np.append(np.frombuffer(encoded, "<u4"), np.uint32(END_ID))
                    if ids.max() > largest:
                        raise ValueError(f"{id_type} does not hold token id {ids.max()}")
                    writer.add(ids)
                    index.append((None if pd.isna(doc_id) else int(doc_id), start, len(ids)))
                    start += len(ids)
            writer.close()
        columns = [pa.array(c, t) for c, t in zip(zip(*index), INDEX_SCHEMA.types)] if index else []
        with system.open_output_stream(f"{root}/{name}.index") as sink:
            with pa.ipc.new_file(sink, INDEX_SCHEMA) as file:
                if index:
                    file.write_batch(pa.record_batch(columns, schema=INDEX_SCHEMA))
        if index:
            yield pd.DataFrame({"shard": [shard], "file": [name], "n_documents": [len(index)], "n_tokens": [start]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(written, MANIFEST_SCHEMA).write.mode("overwrite").parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def sequences(source: pa.NativeFile) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Per batch of an open shard: ids as rows of one array, and their masks.

    On a memory-mapped source both are views of the file.
    """
    file = pa.ipc.open_file(source)
    for i in range(file.num_record_batches):
        ids, mask = file.get_batch(i).columns
        yield ids.flatten().to_numpy(zero_copy_only=True).reshape(len(ids), -1), mask


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document read back: its place in the whole stream, length and ids.

    ``ids`` are little-endian unsigned 32-bit ids, end token included.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, base in zip(batch["file"], batch["base"]):
                with system.open_input_file(f"{root}/{name}.index") as source:
                    index = pa.ipc.open_file(source).read_pandas()
                with system.open_input_file(f"{root}/{name}.arrow") as source:
                    stream = np.concatenate([ids.reshape(-1) for ids, _ in sequences(source)])
                for at in range(0, len(index), 1000):
                    part = index.iloc[at : at + 1000]
                    spans = zip(part["start"], part["start"] + part["n_tokens"])
                    yield pd.DataFrame(
                        {
                            "doc_id": part["doc_id"].astype("Int64"),
                            "start": part["start"] + base,
                            "n_tokens": part["n_tokens"],
                            "ids": [stream[a:b].astype("<u4").tobytes() for a, b in spans],
                        }
                    )

    # The manifest has a row per shard, so its running total fits one task.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    shards = max(1, manifest.count())
    return placed.repartitionByRange(shards, "shard").mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
