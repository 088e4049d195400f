"""Packing of documents into fixed-length training sequences by lexical retrieval.

Documents are indexed in shards: runs of a partition's rows holding a bounded
number of tokens and documents, so a task's memory does not depend on the size of the corpus.
Each shard has its own BM25 inverted index. A sequence starts with a seed, and
the seed's best-scoring documents that are still unused fill it. The document
that overflows is cut there and seeds the next sequence, so only the last sequence
of a partition may be short.

Defined results: a missing or empty text is a document of its end token alone;
repeated rows are packed like any others; equal scores go to the earlier row; an
empty table gives no pieces; columns beside ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from curbwatch.llm.tokens import encoder
from curbwatch.llm.workers import release_memory

SEQUENCE_LENGTH = 2048
END_ID = 1
# A shard ends with either number.
SHARD_TOKENS, SHARD_DOCS = 4_000_000, 100_000
# Documents taken from a batch at a time.
TAKEN = 2_000
# BM25's usual term saturation and length weight.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Terms in more than this share of a shard's documents are kept as whole rows, which add up faster.
COMMON_SHARE = 1 / 8
# The index is made smaller once fewer of its documents than this are unused.
KEPT_SHARE = 7 / 8

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def term_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct words, as text number and word number in one value, how often
    they occur, and the number of words of each text."""
    lowered = pc.utf8_lower(pa.array([text if isinstance(text, str) else "" for text in texts], pa.large_string()))
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lowered))
    del lowered
    entries = pc.list_parent_indices(words).to_numpy().astype(np.int64)
    sizes = np.bincount(entries, minlength=len(texts))
    entries <<= 32
    entries |= words.flatten().dictionary_encode().indices.to_numpy()
    # A shard's words take more memory than all that is made of them.
    del words
    entries.sort()
    starts = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])[: len(entries)])
    return entries[starts], np.diff(starts, append=len(entries)), sizes


class Index:
    """BM25 postings of the unused documents of one shard, as arrays sorted by term."""

    def __init__(self, texts: list[str | None]):
        entries, often, sizes = term_counts(texts)
        docs, self.term = (entries >> 32).astype(np.int32), entries.astype(np.int32)
        del entries
        self.bounds = np.searchsorted(docs, np.arange(len(texts) + 1))
        spread = np.bincount(self.term)
        rarity = np.log1p((len(texts) - spread + 0.5) / (spread + 0.5)).astype(np.float32)
        often = often.astype(np.float32)
        relative = (sizes / max(1.0, float(np.mean(sizes)))).astype(np.float32)
        damp = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative[docs])
        weight = rarity[self.term] * often * (SATURATION + 1) / (often + damp)
        order = np.argsort(self.term, kind="stable")
        order = order[(spread > 1)[self.term[order]]]
        self.docs = np.arange(len(texts), dtype=np.int32)
        self.terms, self.posted, self.weight = self.term[order], docs[order], weight[order]
        self.arrange(len(spread))

    def arrange(self, n_terms: int) -> None:
        """Find each term's postings; those of frequent terms become whole rows."""
        spread = np.bincount(self.terms, minlength=n_terms)
        self.first = np.concatenate([[0], np.cumsum(spread)])
        common = spread > max(1, COMMON_SHARE * len(self.docs))
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((np.count_nonzero(common), len(self.docs)), np.float32)
        entries = common[self.terms]
        self.rows[self.row[self.terms[entries]], self.posted[entries]] = self.weight[entries]

    def keep(self, unused: np.ndarray) -> None:
        """Forget the documents that are used, so later searches read less."""
        stay = unused[self.docs]
        entries = stay[self.posted]
        numbers = np.cumsum(stay, dtype=np.int32) - 1
        self.terms, self.weight = self.terms[entries], self.weight[entries]
        self.posted, self.docs = numbers[self.posted[entries]], self.docs[stay]
        self.arrange(len(self.row))

    def scores(self, seed: int) -> np.ndarray:
        """Score of every document in ``docs`` for all words of the seed."""
        terms = self.term[self.bounds[seed] : self.bounds[seed + 1]]
        rows = self.row[terms]
        scores, terms = self.rows[rows[rows >= 0]].sum(axis=0), terms[rows < 0]
        starts = self.first[terms]
        sizes = self.first[terms + 1] - starts
        # The places of all postings of these terms, one term after another.
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return scores + np.bincount(self.posted[places], self.weight[places], len(scores))

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share a word with the seed, best first; of equals, the earlier row first."""
        terms = self.term[self.bounds[seed] : self.bounds[seed + 1]]
        if not (self.first[terms + 1] > self.first[terms]).any():
            return
        scores, docs = self.scores(seed), self.docs
        scores[~unused[docs]] = 0
        wanted = 16
        while scores.any():
            least = np.partition(scores, -wanted)[-wanted] if wanted < len(scores) else 0
            best = np.flatnonzero((scores >= least) & (scores > 0))
            yield from docs[best[np.argsort(-scores[best], kind="stable")]].tolist()
            scores[best] = 0
            wanted *= 8


@dataclass
class Packer:
    """Fills sequences one after another; the open one goes on into the next shard."""

    length: int
    sequence: int
    offset: int = 0
    pieces: list[tuple] = field(default_factory=list)

    def place(self, doc_id, ids: bytes) -> bool:
        """Add a whole document, cut where sequences end; true if one ended."""
        size, start, ended = len(ids) // 4, 0, False
        while start < size:
            take = min(size - start, self.length - self.offset)
            cut = ids[4 * start : 4 * (start + take)]
            self.pieces.append((doc_id, start, take, cut, size, self.sequence, self.offset))
            start, self.offset = start + take, self.offset + take
            if self.offset == self.length:
                self.sequence, self.offset, ended = self.sequence + 1, 0, True
        return ended

    def pack(self, shard: list[tuple]) -> list[tuple]:
        """Place all documents (id, text, token ids) of a shard and return the pieces."""
        index = Index([text for _, text, _ in shard])
        unused, left = np.ones(len(shard), bool), len(shard)
        pick, following, neighbours = 0, 0, iter(())
        while left:
            seed, unused[pick], left = pick, False, left - 1
            ended = self.place(shard[seed][0], shard[seed][2])
            if left < KEPT_SHARE * len(index.docs):
                index.keep(unused)
            pick = None if ended else next(neighbours, None)
            if pick is None:
                neighbours = index.neighbours(seed, unused)
                pick = next(neighbours, None)
            if pick is None:
                following += int(np.argmax(unused[following:]))
                pick = following
        pa.default_memory_pool().release_unused()
        out, self.pieces = self.pieces, []
        return out


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence and its ids.

    ``ids`` are little-endian unsigned 32-bit token ids; ``start`` and ``offset`` are
    the piece's places in its document and its sequence. A sequence's pieces lie in
    one partition.
    """
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, PIECES_SCHEMA.split(", "))])
    end = END_ID.to_bytes(4, "little")

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*pieces), fields.types)], schema=fields)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer).encode_all
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        shard, tokens = [], 0
        for part in (batch.slice(start, TAKEN) for batch in batches for start in range(0, batch.num_rows, TAKEN)):
            doc_ids, texts = (column.to_pylist() for column in part.columns)
            for doc_id, text, ids in zip(doc_ids, texts, encode_all(texts)):
                shard.append((doc_id, text, ids + end))
                tokens += len(shard[-1][2]) // 4
                if tokens >= SHARD_TOKENS or len(shard) == SHARD_DOCS:
                    yield rows(packer.pack(shard))
                    shard, tokens = [], 0
        if shard:
            yield rows(packer.pack(shard))
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES_SCHEMA)
