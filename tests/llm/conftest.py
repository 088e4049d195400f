"""Made-up documents that hold every case the corpus operators must handle."""

from __future__ import annotations

import random

import pytest

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK = [
    ("b1", " ".join(f"question{i}" for i in range(30))),
    ("b2", "Which river, exactly, flows north?"),
    ("b3", None),
    ("b4", "... !"),
    ("b2", "Which river, exactly, flows north?"),
    (None, " ".join(f"nameless{i}" for i in range(15))),
]


def invented_texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, shared, base = prose(60), prose(25), prose(120).split()
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", "Two  WORDS", "été  naïve 漢字 漢字 # $"]
    texts += [prose(80)] * 3
    texts += [f"{prose(30)}\n{passage}\n{prose(rng.randint(5, 60))}" for _ in range(8)]
    texts += [f"{prose(15)} {shared} {prose(15)} {shared}" for _ in range(3)]
    for changed in range(12):
        copy = list(base)
        for place in range(changed):
            copy[9 * place + 4] = f"changed{changed}"
        texts.append(" ".join(copy))
    texts += [" ".join(["again"] * 70), "\n".join(["the same line here"] * 12), prose(30_000)]
    texts += [f"{prose(20)} {BENCHMARK[0][1].upper()} {prose(n)}" for n in (10, 900)]
    texts += [f"{prose(20)} which RIVER exactly flows north {prose(30)}", BENCHMARK[5][1]]
    texts += [prose(rng.randint(1, 200)) for _ in range(30)]
    return texts


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """(doc_id, text) with ids in no particular order."""
    found = invented_texts()
    ids = random.Random(5).sample(range(-5, 1_000_000), len(found))
    return list(zip(ids, found))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents over several partitions, with columns named like the operators' own."""
    rows = [(i, text, ("en", "de", None)[i % 3], f"site{i % 7}", len(text or "")) for i, text in texts]
    frame = spark.createDataFrame(rows, DOCS_SCHEMA).repartition(5)
    clashing = "node label bucket word row places kept n_words ids start n_removed_lines benchmark_words".split()
    return frame.selectExpr("*", *(f"'extra' as {name}" for name in clashing))


@pytest.fixture(scope="session")
def repeated_rows(spark):
    """Repeated rows, and rows that share an id or lack one."""
    text = "a line that is long enough to be judged\n" + " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (1, "another text"), (None, text), (None, None), (None, text), (2, text)]
    return spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in rows], DOCS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)


@pytest.fixture(scope="session")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK, "item_id string, text string")
