"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

Word stems and short words that mark toxic texts are learned from labelled rows. Features are their density,
how often they follow a second-person word, and the rates of capitals, punctuation and
obfuscated spelling. The trees' probabilities are calibrated on rows they were not fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.folds import in_fold
from featureworks.llm.storage import table, written

#: Digits and signs written for letters, and the letters.
DISGUISE, LETTERS = "013457@$!", "oieastasi"
SECOND_PERSON = "you|your|yours|u|ur|ihr|dich|dein|deine|toi|ton|vous|votre|tú|usted|ustedes"
#: Words shorter than the shortest stem count as a whole.
STEM_LENGTHS = (4, 6)
WORD_END = r"(?!\p{L})"


def stem_pattern(stems: list[str]) -> str:
    """A pattern for words that begin with one of ``stems``, or are one of the short words in it.

    It branches letter by letter.
    """
    tree: dict = {}
    for stem in sorted(stems):
        node = tree
        for letter in [*stem, *([WORD_END] if len(stem) < min(STEM_LENGTHS) else [])]:
            node = node.setdefault(letter, {})
        node[""] = {}

    def branch(node: dict) -> str:
        if "" in node:
            return ""
        parts = [letter + branch(below) for letter, below in sorted(node.items())]
        return parts[0] if len(parts) == 1 else f"(?:{'|'.join(parts)})"

    return rf"(?<!\p{{L}}){branch(tree)}" if stems else r"(?!)"


def toxic_stems(rows: DataFrame, min_rows: int = 5, min_odds: float = 20.0, max_stems: int = 2000) -> list[str]:
    """Stems and words of 2 or 3 letters that are at least ``min_odds`` times as frequent in toxic rows.

    ``rows`` has ``text`` and ``toxic``. A stem must occur in ``min_rows`` toxic rows; the
    ``max_stems`` most frequent of them are used.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}"), F.lit(0)))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*[F.left(w, F.lit(n)) for n in STEM_LENGTHS]))))
    toxic, clean = [max(1, rows.where(F.col("toxic") == label).count()) for label in (1, 0)]
    counts = (rows.select("toxic", F.explode(stems).alias("stem")).groupBy("stem")
              .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean")))
    odds = (F.col("in_toxic") / toxic) / ((F.col("in_clean") + 0.5) / clean)
    best = counts.where((F.col("in_toxic") >= min_rows) & (odds >= min_odds)).orderBy(F.desc("in_toxic"), "stem")
    return [r.stem for r in best.limit(max_stems).collect()]


def features(text: Column, stems: str) -> dict[str, Column]:
    """Dense features of a text; null and empty texts have zeros."""
    text = F.coalesce(text, F.lit(""))
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern)).cast("double")
    words, letters = F.greatest(count(text, r"\S+"), F.lit(1.0)), F.greatest(F.length(text), F.lit(1))
    hits = count(F.lower(text), stems)
    disguised = count(F.translate(F.lower(text), DISGUISE, LETTERS), stems)
    near = rf"(?<!\p{{L}})(?:{SECOND_PERSON})(?!\p{{L}})[^.!?\n]{{0,40}}?{stems}"
    return {
        "hits": F.least(hits, F.lit(20.0)),
        "hit_rate": hits / words,
        "disguised": F.greatest(disguised - hits, F.lit(0.0)),
        "second_person": count(F.lower(text), near),
        "capital_rate": count(text, r"\p{Lu}") / letters,
        "exclamation_rate": count(text, r"[!?]") / letters,
        "punctuation_rate": count(text, r"[^\p{L}\p{N}\s]") / letters,
        "obfuscation_rate": count(text, r"\p{L}[*@$#0-9]+\p{L}") / words,
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. Without both kinds of labels it gives every text ``base_rate``."""

    stems: str
    trees: PipelineModel | None
    calibration: object
    base_rate: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` in a struct column ``record`` beside its ``score`` from 0 to 1."""
        record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
        if self.trees is None:
            return docs.select(record, F.lit(self.base_rate).alias("score"))
        rows = docs.select(record, *[c.alias(n) for n, c in features(F.col("text"), self.stems).items()])
        raw = _probability(self.trees.transform(rows))
        calibrated = self.calibration.transform(raw)
        return calibrated.select("record", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("raw", F.get(vector_to_array("probability"), F.lit(1)))


def fit(labelled: DataFrame, max_rows: int = 20_000, seed: int = 0) -> ToxicityModel:
    """Fit a scorer on ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    Rows with a null label are ignored. Beyond ``max_rows`` rows, a seeded sample of about
    that size is used. A quarter of the rows serves for calibration.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(1, labelled.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1e6
    rows = written(labelled.where(draw < share), "toxicity-sample")
    base_rate = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return ToxicityModel("", None, None, base_rate)
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(4))
    stems = stem_pattern(toxic_stems(rows.where(part != 0)))
    dense = features(F.col("text"), stems)
    train = written(rows.select(part.alias("part"), F.col("toxic").cast("double").alias("toxic"),
                                *[c.alias(n) for n, c in dense.items()]), "toxicity-features")
    assembler = VectorAssembler(inputCols=list(dense), outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=seed)
    trees = PipelineModel([assembler, gbt.fit(assembler.transform(train.where("part != 0")))])
    held = _probability(trees.transform(train.where("part = 0"))).select("toxic", "raw")
    if held.isEmpty():
        held = _probability(trees.transform(train)).select("toxic", "raw")
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(held)
    return ToxicityModel(stems, trees, isotonic, base_rate)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out third; labels that repeat count once."""
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return (docs.select("doc_id", "text").where(~in_fold(F.col("doc_id"), 3, 1))
            .join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score the whole ``documents`` table with a model fitted on its labelled part."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(training_rows(docs, table(spark, data_dir, "labels")))
    return model.score(docs).select(
        "record.doc_id", in_fold(F.col("record.doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
