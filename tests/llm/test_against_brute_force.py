"""Operators with one right answer, against plain Python over the same documents."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbwatch.llm import (
    decontamination,
    near_duplicates,
    packing,
    repeats,
    repetition,
    token_counts,
    token_files,
)
from curbwatch.llm.tokens import encoder, tokenizer_path
from tests.llm import brute
from tests.llm.conftest import BENCHMARK

BYTE_BPE = "byte_bpe_50k.json"


def library_ids(text: str | None) -> list[int]:
    return encoder(tokenizer_path(BYTE_BPE)).library.encode(text or "", add_special_tokens=False).ids


def by_id(rows) -> dict:
    found = {row[0]: tuple(row[1:]) for row in rows}
    assert len(found) == len(rows)
    return found


def test_repetition_measures(docs, texts):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = repetition.repetition_measures(docs).collect()
    assert by_id([tuple(row[n] for n in names) for row in rows]) == {i: brute.repetition(t) for i, t in texts}
    assert not any(row.kept and row.base_failed for row in rows)
    assert any(row.kept for row in rows)


def test_removed_repeats(docs, texts):
    rows = repeats.remove_repeats(docs).collect()
    assert by_id([(*row[:3], brute.sha(row.kept_text)) for row in rows]) == brute.repeats_removed(texts)


def test_benchmark_hits(docs, texts, benchmark):
    items = [(item_id or "", text) for item_id, text in BENCHMARK]
    found = decontamination.find_hits(docs, benchmark).select(
        "doc_id", "benchmark_words", decontamination.hit_words(), F.size("benchmark_items"),
        F.sha2(F.array_join("benchmark_items", ","), 256), decontamination.is_contaminated(),
    )
    assert by_id(found.collect()) == {i: brute.contamination(t, items) for i, t in texts}


def test_benchmark_hits_with_several_automata(docs, benchmark, monkeypatch):
    whole = sorted(decontamination.find_hits(docs, benchmark).select("doc_id", *decontamination.HIT_FIELDS).collect())
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 10)
    parts = decontamination.find_hits(docs, benchmark).select("doc_id", *decontamination.HIT_FIELDS)
    assert sorted(parts.collect()) == whole


def test_near_duplicate_groups(docs, texts):
    groups = near_duplicates.near_duplicate_groups(docs)
    assert by_id(groups.collect()) == brute.near_duplicates(texts)


def test_packing_keeps_every_token_once(docs, texts):
    pieces = packing.pack_documents(docs, tokenizer_path(BYTE_BPE)).collect()
    sequences, documents = {}, {}
    for piece in pieces:
        assert piece.length == len(piece.ids) // 4 > 0
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
        documents.setdefault(piece.doc_id, []).append((piece.start, bytes(piece.ids), piece.doc_tokens))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_LENGTH
    for doc_id, text in texts:
        ids = [*library_ids(text), packing.END_ID]
        parts = sorted(documents[doc_id])
        assert b"".join(part for _, part, _ in parts) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert {size for *_, size in parts} == {len(ids)}
    short = sum(sum(n for _, n in places) < packing.SEQUENCE_LENGTH for places in sequences.values())
    assert short <= docs.rdd.getNumPartitions()


def test_packing_finds_neighbours_by_any_shared_word():
    rare = " ".join(f"rare{i}" for i in range(40))
    texts = [f"{rare} common", rare, *["common here"] * 3, *["nothing alike"] * 40]
    scores = packing.Index(texts).scores(0)
    assert scores[1] > scores[2] == scores[4] > 0 == scores[5]


def test_token_files_round_trip(docs, texts, scratch):
    manifest = token_files.write_token_files(docs, tokenizer_path(BYTE_BPE), scratch)
    rows = by_id(token_files.read_token_files(manifest, scratch).collect())
    start = 0
    for doc_id, text in sorted(texts, key=lambda d: d[0]):
        ids = [*library_ids(text), token_files.END_ID]
        assert rows[doc_id] == (start, len(ids), b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


def test_token_counts_and_cache(spark, docs, texts, scratch):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    count = SentencePieceProcessor(model_file=path)
    expected = {}
    for doc_id, text in texts:
        n = len(count.encode(text or ""))
        expected[doc_id] = len((text or "").encode()), n, n > token_counts.TOKEN_LIMIT
    cache = f"{scratch}/cache"
    assert by_id(token_counts.count_tokens(docs, path, cache).collect()) == expected
    stored = spark.read.parquet(cache)
    distinct = len({hashlib.sha256((t or "").encode()).digest() for _, t in texts})
    assert stored.count() == distinct
    assert by_id(token_counts.count_tokens(docs, path, cache).collect()) == expected
    assert stored.count() == distinct


PIECES = ["a", "the", " ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "é", "7", "'s", "<|endoftext|>", "!", ",", "\r", "日"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join)))
def test_texts_encoded_together_equal_the_library_text_by_text(texts):
    expected = [b"".join(i.to_bytes(4, "little") for i in library_ids(text)) for text in texts]
    assert list(encoder(tokenizer_path(BYTE_BPE)).encode_all(texts)) == expected


@pytest.mark.parametrize("size", [1, 19, 20, 21, 39, 40, 41])
def test_repeats_of_one_word(spark, size):
    texts = [(1, " ".join(["again"] * size)), (2, " ".join(["again"] * size))]
    rows = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert by_id([(*row[:3], brute.sha(row.kept_text)) for row in rows]) == brute.repeats_removed(texts)
