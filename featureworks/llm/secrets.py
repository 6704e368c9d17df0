"""Secrets in texts: credentials by their form, and other strings by how random they look.

Three patterns find assignments, access keys and long hexadecimal strings. All other runs of
20 or more token characters go through a battery of tests against ordinary text:

* letters of ordinary text repeat more often than those of a uniform alphabet (chi-squared),
* it rarely switches between small letters, capitals, digits and signs (runs),
* it alternates between vowels and consonants (serial correlation),
* it has few of the letters that are rare in most languages.

The alphabet of a token decides which tests apply: letters of one case can't switch between
classes, and hexadecimal digits repeat as often as letters of ordinary text. Digits alone are
compared with ordinary numbers, which repeat digits and count up or down.

The tests combine to one p-value. Short runs look random by chance more often than long ones,
so the false-discovery rate is controlled apart for each band of lengths, over all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.storage import table, written


@dataclass(frozen=True)
class Kind:
    """A kind of secret: its pattern and the least length of ``group`` in a match."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}+", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}+", 0, 24),
)
RANDOM = Kind("random", r"[A-Za-z0-9+/_=-]{20,}+", 0, 20)

#: Ordinary text: chance that two letters are equal, that the character class switches
#: between neighbours, and that neighbours switch between vowel and consonant.
REPEATED, CLASS_SWITCH, VOWEL_SWITCH = 0.065, 0.05, 0.6
#: Letters that are rare in ordinary text, and their share at most.
RARE, RARE_SHARE = "jkqvwxyz", 0.1
#: Ordinary long numbers: chance that two digits are equal, and that neighbours differ by 1 at most.
REPEATED_DIGIT, NEAR_DIGIT = 0.2, 0.5
NEAR_DIGITS = "|".join(f"(?<={d})(?=[{max(d - 1, 0)}-{min(d + 1, 9)}])" for d in range(10))
#: Alphabets in the order in which they are tried; all other tokens count as base64.
ALPHABETS = {"digits": "[0-9]+", "letters": "[a-z]+|[A-Z]+", "hex": "[0-9a-f]+|[0-9A-F]+", "base32": "[A-Z2-7]+=*"}
#: -log(p) is counted in steps of this size, up to a limit beyond which all are alike.
STEP, STEPS = 0.05, 1000


def _matches(text: Column, kind: Kind, rank: int) -> Column:
    """Matches of a kind in order, each with the number of characters since the last one."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    pairs = F.zip_with(gaps, found, lambda gap, token: F.struct(
        F.lit(rank).alias("rank"), F.length(gap).alias("gap"), token.alias("token")))
    return F.filter(pairs, lambda m: m.token.isNotNull())


def find_spans(docs: DataFrame) -> DataFrame:
    """Every match of every kind, one row each, and one row without match for other rows.

    Columns: ``row`` (tells rows of ``docs`` apart), ``doc_id``, ``rank`` of the kind, ``start``,
    ``end`` (code points, exclusive) and ``token``. The table is written once.
    """
    kinds = (*KINDS, RANDOM)
    text = F.coalesce("text", F.lit(""))
    matched = [F.when(text.rlike(k.pattern), _matches(text, k, i)).otherwise(F.array()) for i, k in enumerate(kinds)]
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*matched).alias("matches"))
            .select("row", "doc_id", F.posexplode_outer("matches").alias("place", "match")))
    up_to = Window.partitionBy("row", "match.rank").orderBy("place")
    end = F.sum(F.col("match.gap") + F.length("match.token")).over(up_to)
    least = F.element_at(F.array(*[F.lit(k.least) for k in kinds]), F.col("rank") + 1)
    value = F.col("token")
    for rank, kind in enumerate(kinds):
        if kind.group:
            value = F.when(F.col("rank") == rank, F.regexp_extract("token", kind.pattern, kind.group)).otherwise(value)
    spans = (rows.withColumn("end", end)
             .select("row", "doc_id", "match.rank", "end", "match.token")
             .withColumn("valid", F.length(value) >= least)
             .select("row", "doc_id", F.when(F.col("valid"), F.col("rank")).alias("rank"),
                     (F.col("end") - F.length("token")).alias("start"), "end", "token"))
    return written(spans, "spans")


def alphabet(token: Column) -> Column:
    """The smallest alphabet that a token may be written in."""
    return F.coalesce(*[F.when(token.rlike(f"^(?:{pattern})$"), name) for name, pattern in ALPHABETS.items()], F.lit("base64"))


def surprise(token: Column, kind: Column) -> Column:
    """-log(p) of a token of the alphabet ``kind`` under the hypothesis that it is ordinary text."""
    n = F.length(token).cast("double")
    digits, one_case = kind == "digits", kind == "letters"
    count = lambda pattern: F.regexp_count(F.lower(token), F.lit(pattern))
    above = lambda seen, share, places: (seen - share * places) / F.sqrt(share * (1 - share) * places)
    letters = F.array_distinct(F.split(F.lower(token), ""))
    times = F.transform(letters, lambda c: n - F.length(F.replace(F.lower(token), c, F.lit(""))))
    equal_pairs = F.aggregate(times, F.lit(0.0), lambda s, c: s + c * (c - 1))
    expected = F.when(digits, REPEATED_DIGIT).otherwise(REPEATED) * n * (n - 1)
    uniform = (expected - equal_pairs) / F.sqrt(2 * expected + 0.005 * n * n * n)
    switches = F.regexp_count(token, F.lit(
        r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])|(?<=[+/_=-])(?=[A-Za-z0-9])"))
    turns = count(r"(?<=[aeiouy])(?=[^aeiouy])|(?<=[^aeiouy])(?=[aeiouy])")
    tests = F.filter(F.array(
        F.when(kind != "hex", uniform),
        F.when(~digits & ~one_case, above(switches, CLASS_SWITCH, n - 1)),
        F.when(digits, -above(count(NEAR_DIGITS), NEAR_DIGIT, n - 1)).otherwise(-above(turns, VOWEL_SWITCH, n - 1)),
        F.when(one_case, above(count(f"[{RARE}]"), RARE_SHARE, n))), lambda z: z.isNotNull())
    total = F.aggregate(tests, F.lit(0.0), lambda s, z: s + z) / F.sqrt(F.size(tests))
    z = F.least(F.greatest(total, F.lit(-8.0)), F.lit(8.0))
    return F.log1p(F.exp(0.07056 * z * z * z + 1.5976 * z))  # logistic form of the normal tail


def discoveries(spans: DataFrame, false_share: float = 0.01) -> DataFrame:
    """The smallest surprise that counts as a discovery in each band of lengths.

    Benjamini-Hochberg over all candidates of a band, on counts per step of surprise, so the
    result has a bounded number of rows. A band without discoveries has no row.
    """
    down = Window.partitionBy("band").orderBy(F.desc("step"))
    return (spans.groupBy("band", "step").agg(F.count("*").alias("n"))
            .withColumn("found", F.sum("n").over(down))
            .withColumn("tested", F.sum("n").over(Window.partitionBy("band")))
            .where(F.exp(-STEP * F.col("step")) * F.col("tested") <= false_share * F.col("found"))
            .groupBy("band").agg(F.min("step").alias("least_step")))


def scan_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256``
    over the spans of these three kinds, and ``spans``, all spans as ``kind:start:end`` by
    start, then kind. Null and empty texts have none. Repeated rows are each scanned.
    """
    names = [k.name for k in (*KINDS, RANDOM)]
    random = F.col("rank") == len(KINDS)
    steps = F.least(F.floor(surprise(F.col("token"), alphabet(F.col("token"))) / STEP), F.lit(STEPS))
    spans = (find_spans(docs)
             .withColumn("band", F.when(random, F.floor(F.log2(F.length("token")))))
             .withColumn("step", F.when(random, steps)))
    least = discoveries(spans.where(random), false_share)
    kept = F.col("rank").isNotNull() & (~random | F.coalesce(F.col("step") >= F.col("least_step"), F.lit(False)))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("rank") + 1)
    label = F.concat_ws(":", name, F.col("start"), F.col("end"))
    found = spans.join(least, "band", "left").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.sort_array(F.collect_list(F.when(kept, F.struct("start", "rank", label.alias("label"))))).alias("found"))
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("found", lambda s: s["rank"] < len(KINDS))
    return found.select("doc_id", *[count(i).alias(f"n_{k.name}") for i, k in enumerate(KINDS)],
                        F.sha2(F.array_join(base.getField("label"), ","), 256).alias("base_sha256"),
                        F.array_join("found.label", ",").alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return scan_secrets(table(spark, data_dir, "documents"))
