"""Operators judged by their purpose: pseudonyms, quality verdicts, boilerplate; and odd rows for all."""

from __future__ import annotations

import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbwatch import session
from curbwatch.llm import (
    boilerplate,
    decontamination,
    language_model,
    near_duplicates,
    packing,
    pseudonyms,
    repeats,
    repetition,
    token_counts,
    token_files,
)
from curbwatch.llm.compressed import compressed, compressed_ascending, expanded, expanded_ascending
from curbwatch.llm.tokens import tokenizer_path
from tests.llm.conftest import DOCS_SCHEMA

# Made up for the test, like every address and number below.
PERSONAL = "Write to jo.doe@mail.example or call (212) 555-0142 by 2021-03-04; card 4111 1111 1111 1111, host 10.0.0.7."


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def pseudonymised(spark, texts, key="key"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [(row.text, row.n_replaced) for row in pseudonyms.pseudonymise(docs, key).orderBy("doc_id").collect()]


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    (one, n), (two, _), plain, missing, wrong = pseudonymised(
        spark, [PERSONAL, f"Again: {PERSONAL}", "No data, 12 items.", None, "Card 4111 1111 1111 1112, day 2021-13-45."]
    )
    assert n == 5 and two == f"Again: {one}"
    form = r"Write to \S+@\S+ or call \(\d{3}\) \d{3}-\d{4} by (\d{4}-\d\d-\d\d); card ((?:\d{4} ){3}\d{4}), host [\d.]+\."
    match = re.fullmatch(form, one)
    assert match and luhn(match[2].replace(" ", "")) and match[1] != "2021-03-04"
    assert plain == ("No data, 12 items.", 0) and missing == (None, 0)
    assert wrong == ("Card 4111 1111 1111 1112, day 2021-13-45.", 0)
    assert pseudonymised(spark, [PERSONAL], "other key")[0][0] != one


def test_different_values_get_different_pseudonyms(spark):
    phones = [f"212-555-{i:04d}" for i in range(500)]
    dates = [f"20{y:02d}-{m:02d}-{d:02d}" for y in range(5) for m in range(1, 13) for d in (1, 15, 28)]
    for values in (phones, dates):
        changed = [text for text, _ in pseudonymised(spark, values)]
        assert len(set(changed)) == len(values)
        assert all(re.fullmatch(r"\d{3}-\d{3}-\d{4}|\d{4}-\d\d-\d\d", text) for text in changed)


def test_telephone_numbers_of_other_countries(spark):
    # Made up for the test.
    numbers = ["+49 30 901820", "+33 1 23 45 67 89", "+34 912-345-678", "+49 (0)30 901821", "+4915112345678", "+352 26 12 34"]
    changed = pseudonymised(spark, [f"Tel. {number}, abends" for number in numbers])
    for number, (text, n) in zip(numbers, changed):
        form = re.sub(r"\d", r"\\d", re.escape(number))
        assert n == 1 and number not in text and re.fullmatch(rf"Tel\. {form}, abends", text)
        assert text[5:8] == number[:3]
    many = [f"+49 30 {i}" for i in range(901000, 901400)]
    assert len({text for text, _ in pseudonymised(spark, many)}) == len(many)
    plain = ["+999 123 456 78", "+49 30", "+1 (017) 555-7713"]
    assert pseudonymised(spark, plain) == [(text, 0) for text in plain]


def test_pseudonymising_uses_no_python_workers(docs):
    plan = pseudonyms.pseudonymise(docs, "key")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def invented_sentences(rng: random.Random, n: int) -> str:
    subjects, verbs, objects = (["the cat", "a dog", "my friend"], ["sees", "likes", "finds"], ["a tree", "the sea"])
    return " ".join(f"{rng.choice(subjects)} {rng.choice(verbs)} {rng.choice(objects)}" for _ in range(n))


def test_quality_verdicts_tell_prose_from_shuffled_words(spark):
    rng, rows, good = random.Random(1), [], set()
    for doc_id in range(900):
        text = invented_sentences(rng, rng.randint(10, 30))
        if doc_id % 3 == 2:
            text = " ".join(sorted(text.split(), key=lambda _: rng.random()))
        else:
            good.add(doc_id)
        rows.append((doc_id, text, "en", "site", len(text)))
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, 1) for i in good if i < 600], "doc_id bigint, quality int")
    kept = {row.doc_id for row in language_model.quality_verdicts(docs, labels).where("kept").collect()}
    unseen = {i for i in range(600, 900)}
    assert len(kept & good & unseen) >= 0.97 * len(good & unseen)
    assert len((kept - good) & unseen) <= 0.03 * len(unseen - good)


def test_quality_model_knows_every_trusted_word(spark):
    """Rare words after far more frequent ones than any fixed vocabulary would hold."""
    frequent = " ".join(f"w{i}" for i in range(70_000))
    rows = [(i, frequent, "en", "site", 1) for i in range(2)]
    rows += [(i, f"rare{i % 10} words stand here", "en", "site", 1) for i in range(2, 42)]
    rows += [(100, "rare3 rare4 rare5", "en", "site", 1), (101, "new3 new4 new5", "en", "site", 1)]
    rows = [(i, " ".join([text] * 5) if i < 2 else text, *rest) for i, text, *rest in rows]
    labels = spark.createDataFrame([(i, 1) for i in range(42)], "doc_id bigint, quality int")
    verdicts = language_model.quality_verdicts(spark.createDataFrame(rows, DOCS_SCHEMA), labels)
    perplexity = {row.doc_id: row.perplexity for row in verdicts.collect()}
    assert perplexity[100] < 0.9 * perplexity[101]


def test_word_pairs_of_trusted_text_take_few_bytes(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 50_000}" for _ in range(2_000)) for _ in range(100)]
    pairs = {pair for text in texts for pair in zip(["", *text.split()], [*text.split(), ""])}
    rows = language_model.count_pairs(spark.createDataFrame([(text,) for text in texts], "text string").repartition(2), 4).collect()
    assert sum(len(cell) for row in rows for cell in row[1:]) < 10 * len(pairs)


def test_quality_verdicts_leave_only_the_scores_on_disk(spark, docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "work_root", lambda _: str(tmp_path))
    labels = spark.createDataFrame([(i, 1) for i, _ in texts[::2]], "doc_id bigint, quality int")
    freed = spark.conf.get(session.FREE_SHUFFLES, None)
    verdicts = language_model.quality_verdicts(docs, labels)
    assert [folder.name.rpartition("-")[0] for folder in tmp_path.iterdir()] == ["scores"]
    assert verdicts.count() == len(texts)
    assert spark.conf.get(session.FREE_SHUFFLES, None) == freed


@pytest.mark.parametrize("kind", [np.uint32, np.uint64, np.float32])
@pytest.mark.parametrize("n", [0, 1, 1000])
def test_compressed_arrays_come_back(kind, n):
    values = np.sort(np.random.default_rng(n).random(n) * np.float64(2**31)).astype(kind)
    assert np.array_equal(expanded(compressed(values[::-1]), kind), values[::-1])
    if kind != np.float32:
        assert np.array_equal(expanded_ascending(compressed_ascending(values), kind), values)


def test_quality_without_trusted_text_rejects_only_wordless_rows(spark, docs, texts):
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id bigint, quality int")
    rows = language_model.quality_verdicts(docs, labels).collect()
    assert {row.doc_id: row.kept for row in rows} == {i: bool((text or "").split()) for i, text in texts}


def test_boilerplate_of_many_sites_keeps_its_first_copy(spark):
    menu, local = "Home | About us | Contact | Imprint", "A line that only one site repeats"
    rows = [(i, f"text {i}\n {menu}\n{local if i < 30 else f'end {i}'}", "en", f"site{i % 12 if i >= 30 else 0}", 1) for i in range(60)]
    few = "Nine sites carry this line, one too few"
    rows += [(100 + i, few, "en", f"site{i}", 1) for i in range(9)]
    out = {row.doc_id: row for row in boilerplate.remove_boilerplate(spark.createDataFrame(rows, DOCS_SCHEMA)).collect()}
    assert out[0].text == rows[0][1] and out[0].n_removed_lines == 0
    assert all(out[i].text == rows[i][1].replace(f"\n {menu}", "") and out[i].n_lines == 3 for i in range(1, 60))
    assert all(out[100 + i].text == few for i in range(9))


def test_short_boilerplate_is_removed_and_blank_lines_stay(spark):
    rows = [(i, f"text {i}\n\n \t\nRead more\nend {i}", "en", f"site{i}", 1) for i in range(12)]
    out = {row.doc_id: row.text for row in boilerplate.remove_boilerplate(spark.createDataFrame(rows, DOCS_SCHEMA)).collect()}
    assert out == {i: text if i == 0 else text.replace("Read more\n", "") for i, text, *_ in rows}


def test_long_benchmark_spans_are_cut_and_short_ones_stay(spark):
    item = " ".join(f"item{i}" for i in range(60))
    filler = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, f"{filler}. {item}, {filler}"), (2, f"{filler} {' '.join(item.split()[:20])}"), (3, item)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    kept = {row.doc_id: row.text for row in decontamination.remove_benchmark(docs, items).collect()}
    assert kept == {1: f"{filler}. , {filler}", 2: rows[1][1]}


OPERATORS = {
    "packing": lambda docs, _: packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).where("start = 0"),
    "repetition": lambda docs, _: repetition.repetition_measures(docs),
    "repeats": lambda docs, _: repeats.remove_repeats(docs),
    "pseudonyms": lambda docs, _: pseudonyms.pseudonymise(docs, "key"),
    "decontamination": lambda docs, _: decontamination.find_hits(
        docs, docs.sparkSession.createDataFrame([], "item_id string, text string")
    ),
    "near duplicates": lambda docs, _: near_duplicates.near_duplicate_groups(docs),
    "boilerplate": lambda docs, _: boilerplate.remove_boilerplate(docs),
    "token counts": lambda docs, folder: token_counts.count_tokens(docs, tokenizer_path("piece_bpe_32k.model"), folder),
    "token files": lambda docs, folder: token_files.read_token_files(
        token_files.write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), folder), folder
    ),
    "quality": lambda docs, _: language_model.quality_verdicts(
        docs, docs.sparkSession.createDataFrame([(2, 1)], "doc_id bigint, quality int")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_repeated_rows_missing_ids_and_empty_tables(repeated_rows, no_docs, scratch, name):
    ids = sorted(str(row.doc_id) for row in OPERATORS[name](repeated_rows, f"{scratch}/a").collect())
    assert ids == ["1", "1", "1", "2", "None", "None", "None"]
    assert OPERATORS[name](no_docs, f"{scratch}/b").count() == 0


def test_lines_exactly_at_the_threshold_are_all_found(spark):
    # Made-up lines: half of them on ten sites, half on nine.
    rows = spark.range(2_000).selectExpr("id AS line", "explode(sequence(1, IF(id < 1000, 10, 9))) AS site")
    docs = rows.selectExpr("line * 100 + site AS doc_id", "concat('line ', line, '\\n', uuid()) AS text", "concat('s', site) AS source")
    docs.write.parquet(path := f"{tempfile.mkdtemp(prefix='curbwatch-lines-')}/docs")
    cut = boilerplate.remove_boilerplate(spark.read.parquet(path)).where("n_removed_lines > 0")
    found = cut.selectExpr("doc_id div 100 AS line").groupBy("line").count().collect()
    assert {row.line: row["count"] for row in found} == {line: 9 for line in range(1_000)}


def changed(spark, texts: list[str]) -> list[str]:
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [row.text for row in pseudonyms.pseudonymise(frame, "k").orderBy("doc_id").collect()]


def test_telephone_numbers_with_few_separators(spark):
    # Invented numbers.
    found = ["+12125550142", "(212)5550142", "+1 (212) 555-0142", "212-555-0142", "1 212 555 0142", "+1212-5550142"]
    new = changed(spark, found)
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(found, new))
    # The same number gets the same pseudonym in every format.
    assert len({re.sub(r"\D", "", text)[-10:] for text in new}) == 1
    assert changed(spark, ["2125550142", "12125550142"]) == ["2125550142", "12125550142"]


def test_all_slash_dates_stay_different(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1990-01-01', DATE'2009-12-31')) AS day")
    texts = days.selectExpr("explode(array(date_format(day, 'MM/dd/yyyy'), date_format(day, 'dd/MM/yyyy'))) AS text").distinct()
    new = pseudonyms.pseudonymise(texts.withColumn("doc_id", F.lit(1)), "k")
    assert new.select("text").distinct().count() == texts.count()


def test_address_with_endless_domain(spark):
    text = "write to someone@" + "a." * 200_000 + "com."
    assert re.fullmatch(r"write to u[0-9a-f]{16}@mail\.example\.", changed(spark, [text])[0])


def test_benchmark_text_is_found_and_cut_by_the_same_workers(spark):
    # Made-up texts; a second Python operator would double the workers of every task.
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", "b")], "item_id string, text string")
    plan = decontamination.remove_benchmark(docs, items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
