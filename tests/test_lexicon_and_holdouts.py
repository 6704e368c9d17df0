"""Lemma lookups in lexicons of any size, grouped holdouts and sale times."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from featureworks.functions.dates import sale_instant
from featureworks.operators.lexicon import Lexicon
from featureworks.plans import posts


@pytest.mark.parametrize("size, max_inline", [(0, 10), (3, 10), (3000, 5000), (3000, 100)])
def test_lemmas_of_any_lexicon(spark, size, max_inline):
    verbs = spark.createDataFrame([(f"form{i}", f"lemma{i}") for i in range(size)], "form string, lemma string")
    stops = spark.createDataFrame([("the",)], "word string")
    rows = [(1, ["the", "form2", "form2999", "other", "form2"]), (2, []), (3, ["lemma2"])]
    got = Lexicon(stops, verbs, max_inline).apply(spark.createDataFrame(rows, "id long, tokens array<string>"), "tokens", "id")
    lemma = lambda t: t.replace("form", "lemma") if t.startswith("form") and int(t[4:]) < size else t
    assert {r.id: r.tokens for r in got.collect()} == {i: [lemma(t) for t in tokens if t != "the"] for i, tokens in rows}


@pytest.mark.parametrize("seed", [52, 53])
def test_no_text_stands_on_both_sides(spark, odd, seed):
    cleaned = posts.cleaned(spark.read.parquet(f"{odd}/post_train.parquet"), posts.lexicon(spark, odd))
    cleaned = cleaned.unionByName(cleaned.where("id % 3 = 0").withColumn("id", F.col("id") + 1_000_000)).persist()
    members = defaultdict(list)
    for r in cleaned.select("id", "clean_text").collect():
        members[r.clean_text or ""].append(r.id)
    got = {r.id: (r.group_id, r.side) for r in posts.grouped_holdout(cleaned.repartition(3), seed=seed).collect()}
    assert len(got) == sum(map(len, members.values()))
    for ids in members.values():
        assert {got[i] for i in ids} == {(min(ids), got[ids[0]][1])}
    held = sum(side == "test" for _, side in got.values())
    assert 0 <= held - math.ceil(len(got) / 5) < max(map(len, members.values()))
    other = posts.grouped_holdout(cleaned, seed=seed + 1).where("side = 'test'").count()
    assert other and {i for i, (_, side) in got.items() if side == "test"} != {
        r.id for r in posts.grouped_holdout(cleaned, seed=seed + 1).where("side = 'test'").collect()}


def test_sale_times_with_more_than_a_time_count_as_midnight(spark):
    rows = spark.createDataFrame([("09:59",), ("09:59\n",), ("9:59",), ("24:00",), (None,)], "t string")
    hours = [r[0] for r in rows.select(F.hour(sale_instant(F.lit("2020-01-01").cast("date"), "t"))).collect()]
    assert hours == [9, 0, 0, 0, 0]
