"""The filter audit against a plain run of every filter order."""

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from featureworks.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, failed string"
LABELS = "doc_id long, quality int, toxic int, part string"


def plain_audit(docs, labels):
    """Apply the filters one after the other, for each order and part."""
    by_text, marks = defaultdict(list), defaultdict(lambda: (0, 0))
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            by_text[text or ""].append(doc_id)
    for doc_id, quality, toxic, *_ in labels:
        marks[doc_id] = (max(marks[doc_id][0], int(quality == 1)), max(marks[doc_id][1], int(toxic == 1)))
    rows = defaultdict(list)
    for doc_id, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and doc_id > min(by_text[text])}
        rows[lang or ""].append(({f for f, failed in fails.items() if failed}, *(marks[doc_id] if doc_id is not None else (0, 0))))
    out, removed_in = {}, defaultdict(int)
    for part, members in rows.items():
        for order in permutations("ABCDE"):
            left, name = members, "".join(order)
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                failing = [m for m in members if f in m[0]]
                left = [m for m in left if f not in m[0]]
                removed_in[part, f] += len(gone)
                out[part, name, step] = [len(left), len(gone), len(failing) - len(gone), sum(m[0] == {f} for m in members),
                                         sum(m[1] for m in gone), sum(m[2] for m in gone)]
    return {(p, o, s): (*v, removed_in[p, o[s - 1]]) for (p, o, s), v in out.items()}


def made_rows():
    """Made-up texts that fail the filters in many combinations, with copies, nulls and repeated ids."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "A#", "é" * 50]
    for _ in range(60):
        some = words[:rng.choice([20, 400])]
        text = " ".join(rng.choice(some) for _ in range(rng.choice([5, 150, 199, 200, 230])))
        texts.append(text + rng.choice(["", " 100%", " LOUD" * 30]))
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None]), "x", None) for i in range(300)]
    rows += [rows[7], rows[7], (8, rows[9][1], "fr", None, None), (None, texts[9], "en", None, None), (None, texts[9], "en", None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "x") for i in range(0, 320, 2)]
    return rows, labels + [labels[3], (labels[3][0], 1, 1, "x"), (None, 1, 1, "x")]


def test_every_step_of_every_order(spark):
    docs, labels = made_rows()
    counts = filter_audit.failure_counts(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, LABELS))
    got = filter_audit.audit(counts).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain_audit(docs, labels)
    assert len(got) == 600 * 4


def test_whole_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{odd}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    got = filter_audit.document_filter_audit(spark, odd)
    assert [f.dataType.simpleString() for f in got.schema] == ["string", "string", "int"] + ["bigint"] * 7
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == plain_audit(docs, labels)


def test_no_documents(spark):
    nothing = filter_audit.failure_counts(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS))
    assert filter_audit.audit(nothing).count() == 0


@pytest.mark.parametrize("filters", [2, 3, 5])
def test_shares_are_averages_over_orders(filters):
    rng = random.Random(filters)
    removed = [0] + [rng.randrange(1000) for _ in range((1 << filters) - 1)]
    want = [0] * filters
    orders = list(permutations(range(filters)))
    for order in orders:
        before = 0
        for i in order:
            want[i] += removed[before | 1 << i] - removed[before]
            before |= 1 << i
    assert [v * len(orders) for v in filter_audit.shapley_values(removed, filters)] == want


def test_a_hot_text_is_counted_before_it_moves(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"), F.lit("en").alias("lang"))
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([], LABELS)).collect()
    assert sorted((r.failed, r.rows) for r in counts) == [(1, 1), (17, 1999)]
