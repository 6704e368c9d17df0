"""What each corpus filter removes on its own, together with others and in any order.

Documents are counted once by the set of filters they fail. Sums over these counts give what each
of the 32 coalitions of filters removes, and differences of coalitions give every step of every
order. The fair share of a filter, its Shapley value, is the exact solution of a least-squares
problem over the coalitions, constrained to share out all that the filters remove together.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.storage import table

FILTERS = "ABCDE"
WORD = r"[^\x20\x09-\x0D]+"
MEASURES = ("rows", "good", "toxic")


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    A: fewer than 200 words. B: less than half of the words are distinct. C: over 3% of the
    characters are capitals from A to Z. D: it holds one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = (F.size(words) < 200, 2 * F.size(F.array_distinct(words)) < F.size(words),
             100 * capitals.cast("long") > 3 * F.length(text), text.rlike(r"[#$%&*|]"))
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and ``failed``, the bits of the filters they fail.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. Beside the filters of ``text_failures`` there is E: a smaller id has the same
    text. Columns: ``part`` (the language), ``failed``, ``rows``, ``good`` (labelled with quality
    1) and ``toxic`` (labelled 1). Null texts and languages are empty. A row without an id has no
    labels and never fails E, nor do rows that share the smallest id. Of several labels of
    an id, the greatest counts. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows without an id match no label; they are dealt out by a number of their own.
    apart = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id() % 1009 + 1).otherwise(0)
    docs = docs.select("doc_id", apart.alias("apart"), F.coalesce("lang", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("text_key"), text_failures(text).alias("failed"))
    labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    labelled = docs.join(labels.withColumn("apart", F.lit(0).cast("long")), ["doc_id", "apart"], "left").na.fill(0, ["good", "toxic"])
    alike = ["text_key", "failed", "part", "good", "toxic"]
    copies = (labelled.groupBy("doc_id", "apart", *alike).agg(F.count("*").alias("n"))
              .groupBy(*alike).agg(
                  F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
                  F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")))
    smallest = F.min("first.doc_id").over(Window.partitionBy("text_key"))
    first = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    repeats = 1 << FILTERS.index("E")
    split = F.inline(F.array(F.struct(F.col("failed").alias("failed"), first.alias("rows")),
                             F.struct((F.col("failed") + repeats).alias("failed"), (F.col("n") - first).alias("rows"))))
    return (copies.withColumn("smallest", smallest).select("part", "good", "toxic", split)
            .groupBy("part", "failed").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("good")).alias("good"),
                                           F.sum(F.col("rows") * F.col("toxic")).alias("toxic"))
            .where("rows > 0"))


def coalition_removals(counts: dict[int, int], filters: int) -> list[int]:
    """What each set of filters, given by its bits, removes: documents that fail any of them."""
    return [sum(n for failed, n in counts.items() if failed & chosen) for chosen in range(1 << filters)]


def shapley_values(removed: list[int], filters: int) -> list[Fraction]:
    """Each filter's share in ``removed``, the removals of all coalitions, by constrained least squares.

    The shares of a coalition's filters should add up to what it removes, with the Shapley
    kernel as its weight, and those of all filters must. The normal equations with their
    multiplier are solved in rationals, so the shares are exact.
    """
    everyone, players = (1 << filters) - 1, range(filters)
    system = [[Fraction(0)] * (filters + 2) for _ in range(filters + 1)]
    for chosen in range(1, everyone):
        size = chosen.bit_count()
        weight = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        members = [i for i in players if chosen >> i & 1]
        for i in members:
            system[i][-1] += weight * removed[chosen]
            for j in members:
                system[i][j] += weight
    for i in players:
        system[i][filters] = system[filters][i] = Fraction(1)
    system[filters][-1] = Fraction(removed[everyone])
    for column in range(filters + 1):
        pivot = next(r for r in range(column, filters + 1) if system[r][column])
        system[column], system[pivot] = system[pivot], system[column]
        top = [x / system[column][column] for x in system[column]]
        system = [top if r == column else [x - row[column] * t for x, t in zip(row, top)] for r, row in enumerate(system)]
    return [system[i][-1] for i in players]


def part_report(part: str, counts: dict[str, dict[int, int]]) -> pd.DataFrame:
    """Every step of every filter order in one part, from its counts by measure and failed filters."""
    filters, total = len(FILTERS), sum(counts["rows"].values())
    rows, good, toxic = (coalition_removals(counts[m], filters) for m in MEASURES)
    shares = [int(v * factorial(filters)) for v in shapley_values(rows, filters)]
    steps = []
    for order in permutations(range(filters)):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after, others = before | 1 << i, len(rows) - 1 - (1 << i)
            removed = rows[after] - rows[before]
            steps.append((part, name, step, total - rows[after], removed, rows[1 << i] - removed, rows[-1] - rows[others],
                          good[after] - good[before], toxic[after] - toxic[before], shares[i]))
            before = after
    return pd.DataFrame(steps, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost", "shapley"])


def audit(counts: DataFrame) -> DataFrame:
    """Steps of all filter orders for every part of ``failure_counts``.

    Columns: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after it, ``removed`` by it,
    ``redundant`` (fail its filter, but went earlier), ``unique_fails`` (fail no other filter),
    ``good_lost``, ``toxic_lost`` and ``shapley``, the filter's removals summed over all orders.
    """
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                yield part_report(part, {m: {int(c["failed"]): int(c[m]) for c in cells} for m in MEASURES})

    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))  # 32 at most
    numbers = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return cells.mapInPandas(report, f"part string, filter_order string, step int, {numbers}")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five filters on the whole ``documents`` table, by language."""
    return audit(failure_counts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))
