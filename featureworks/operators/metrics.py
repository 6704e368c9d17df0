"""Evaluation metrics of scored rows, as distributed aggregations.

Every metric reduces rows to small per-group tables first (confusion counts, or counts per
distinct score), so the shuffle carries partial aggregates instead of rows. Ordered sums
over scores (for ROC area and curves) are cut into ranges of about equally many scores;
ranges only spread the work, they never change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from featureworks.functions.rounding import round_half_even
from featureworks.operators.running import order_ranges
from featureworks.session import materialize

CLIP = 1e-7  # probabilities are clipped to [CLIP, 1 - CLIP] before taking logs


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


# ---------------------------------------------------------------------------------------
# Label / prediction metrics
# ---------------------------------------------------------------------------------------

def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per group, true label and predicted class (prediction cast to an integer)."""
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return rows.groupBy(*by, F.col(label).cast("int").alias("label"),
                        F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


def accuracy(df: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction",
             digits: int | None = 4) -> DataFrame:
    """Rows with a label and a prediction, and the share where they agree."""
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(F.when(F.col(label).cast("double") == F.col(prediction).cast("double"), 1).otherwise(0)).alias("__hit"),
    )
    acc = F.col("__hit") / F.col("rows")
    return agg.select(*by, "rows", (round_half_even(acc, digits) if digits is not None else acc).alias("accuracy"))


def weighted_scores(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Support-weighted precision, recall and F1 per group from confusion counts.

    For each class present among the labels: precision = correct / predicted as the
    class (0 when never predicted), recall = correct / labelled as the class, F1 their
    harmonic mean (0 when both are 0); each is weighted by the class's share of rows.
    Works on the small confusion table, never on rows.
    """
    support = confusion.groupBy(*by, "label").agg(F.sum("rows").alias("support"))
    predicted = (confusion.groupBy(*by, F.col("prediction").alias("label"))
                 .agg(F.sum("rows").alias("predicted")))
    correct = (confusion.where(F.col("label") == F.col("prediction"))
               .groupBy(*by, "label").agg(F.sum("rows").alias("correct")))
    per_class = (support.join(predicted, [*by, "label"], "left").join(correct, [*by, "label"], "left")
                 .fillna(0, subset=["predicted", "correct"]))
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.col("correct") / F.col("support")
    per_class = per_class.withColumn("p", p).withColumn("r", r).withColumn(
        "f1", F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r")))
        .otherwise(F.lit(0.0)))
    total = F.sum("support").over(Window.partitionBy(*by)) if by else F.sum("support").over(Window.partitionBy())
    per_class = per_class.withColumn("w", F.col("support") / total)
    return per_class.groupBy(*by).agg(
        F.sum("support").cast("long").alias("rows"),
        F.sum(F.col("w") * F.col("p")).alias("weighted_precision"),
        F.sum(F.col("w") * F.col("r")).alias("weighted_recall"),
        F.sum(F.col("w") * F.col("f1")).alias("weighted_f1"),
    )


# ---------------------------------------------------------------------------------------
# Probability metrics
# ---------------------------------------------------------------------------------------

def cross_entropy(df: DataFrame, by: Sequence[str], label: str = "label", probs: str = "probability",
                  digits: int | None = 4) -> DataFrame:
    """Mean ``-ln p[label]`` per group, ``p`` clipped to [1e-7, 1 - 1e-7]; rows whose list
    has no entry at the label's position are left out. A label is the number of a class or one-hot: an
    array with a 1 at that place."""
    one_hot = isinstance(df.schema[label].dataType, ArrayType)
    lab = (F.array_position(F.col(label).cast("array<double>"), 1.0) - 1 if one_hot else F.col(label)).cast("int")
    p = F.when((lab >= 0) & (lab < F.size(probs)), F.try_element_at(F.col(probs), lab + 1))
    rows = df.where(F.col(label).isNotNull() & F.col(probs).isNotNull()).withColumn("__p", p)
    rows = rows.where(F.col("__p").isNotNull() & ~F.isnan("__p"))
    clipped = F.least(F.greatest(F.col("__p"), F.lit(CLIP)), F.lit(1 - CLIP))
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("rows"), F.avg(-F.log(clipped)).alias("ce"))
    ce = round_half_even("ce", digits) if digits is not None else F.col("ce")
    return agg.select(*by, "rows", ce.alias("cross_entropy"))


def positive_score(probs: str = "probability") -> Column:
    """P(class 1) of a probability list, null when the list has no second entry."""
    return F.when(F.size(probs) >= 2, F.try_element_at(F.col(probs), F.lit(2)))


def score_counts(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Positive, negative and all ``rows`` per group and distinct score (map-side combined).

    Rows with another label count as neither, so a group without labels 0 and 1 keeps its rows."""
    rows = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())
    return rows.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg"),
        F.count(F.lit(1)).alias("rows"),
    )


def cumulative_by_score(counts: DataFrame, by: Sequence[str], score: str, measures: Sequence[str],
                        descending: bool = False) -> DataFrame:
    """For each group and distinct score, the sums of ``measures`` over strictly lower
    scores (``before_<m>``), or strictly higher ones when ``descending``, and over the whole
    group (``all_<m>``).

    The scores are cut into ranges of about equal size, wherever they lie. Totals of the
    ranges give each an offset, and a window inside each range adds the local part, so a
    group holding most scores is spread over many tasks.
    """
    ranged = materialize(order_ranges(counts, [*by, score]))
    totals = ranged.groupBy(*by, "__range").agg(*[F.sum(m).alias(m) for m in measures])
    order = lambda c: F.col(c).desc() if descending else F.col(c).asc()
    group = Window.partitionBy(*by)
    earlier_ranges = group.orderBy(order("__range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "__range", *[F.coalesce(F.sum(m).over(earlier_ranges), F.lit(0)).alias(f"__o_{m}") for m in measures],
                            *[F.sum(m).over(group).alias(f"all_{m}") for m in measures])
    earlier = Window.partitionBy(*by, "__range").orderBy(order(score)).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(offsets, [*by, "__range"], "inner")
    for m in measures:
        out = out.withColumn(f"before_{m}", F.col(f"__o_{m}") + F.coalesce(F.sum(m).over(earlier), F.lit(0)))
    return out.drop("__range", *[f"__o_{m}" for m in measures])


def roc_auc(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
            digits: int | None = 4) -> DataFrame:
    """Exact ROC area per group: (pairs where the positive scores higher + half the tied
    pairs) / (positives * negatives); null when a class is missing. Integer pair counts
    are summed as decimals, so the area does not overflow or depend on order."""
    counts = score_counts(df, by, score, label)
    cum = cumulative_by_score(counts, by, score, ["neg"])
    pairs = F.col("pos").cast("decimal(38,0)") * (2 * F.col("before_neg") + F.col("neg")).cast("decimal(38,0)")
    agg = cum.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(pairs).alias("__pairs2"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__pairs2").cast("double") / (F.lit(2.0) * F.col("positives") * F.col("negatives")))
    return agg.select(*by, "positives", "negatives",
                      (round_half_even(auc, digits) if digits is not None else auc).alias("roc_auc"))


def calibration(df: DataFrame, by: Sequence[str], groups: int = 10, score: str = "score", label: str = "label") -> DataFrame:
    """Scores and the share of label 1 in each of up to ``groups`` groups of rising score.

    A row's ``risk_group`` is one more than the whole part of ``groups`` times the share of lower scores, so
    equal scores share a group. Rows without a label or a score are left out.
    """
    ranked = cumulative_by_score(score_counts(df, by, score, label), by, score, ["rows"])
    group = (F.floor(groups * F.col("before_rows") / F.col("all_rows")) + 1).cast("int")
    return ranked.groupBy(*by, group.alias("risk_group")).agg(
        F.sum("rows").alias("rows"), F.min(score).alias("min_score"), F.max(score).alias("max_score"),
        (F.sum(F.col(score) * F.col("rows")) / F.sum("rows")).alias("mean_score"), F.sum("pos").alias("positives"))


THRESHOLDS = 1000  # most score thresholds the approximate ROC area uses


def roc_auc_binned(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
                   thresholds: int = THRESHOLDS) -> DataFrame:
    """ROC area from at most ``thresholds`` score thresholds per group.

    Thresholds are approximate quantiles of the group's scores (one sketch aggregation), so
    each bin holds about 1/thresholds of the rows whatever the score distribution; pairs
    inside a bin count half. The error is at most about half the largest bin share, far
    below 0.01. A row is compared with every 32nd threshold of its group, then with the 32
    that follow the last lower one.
    """
    rows = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isin(0, 1))
    qs = [i / thresholds for i in range(1, thresholds)]
    cuts = rows.groupBy(*by).agg(F.array_distinct(F.percentile_approx(score, qs, 10 * thresholds)).alias("__cuts"))
    lower = lambda some: F.size(F.filter(some, lambda t: t < F.col(score)))
    coarse = F.filter("__cuts", lambda t, i: i % 32 == 31)
    binned = rows.join(cuts.withColumn("__coarse", coarse), list(by), "inner").withColumn("__skip", 32 * lower(F.col("__coarse")))
    binned = binned.withColumn("__bin", F.col("__skip") + lower(F.slice("__cuts", F.col("__skip") + 1, F.lit(32))))
    per_bin = binned.groupBy(*by, "__bin").agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg"),
    )
    below = Window.partitionBy(*by).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("__below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    pairs = F.col("pos").cast("decimal(38,0)") * (2 * F.col("__below") + F.col("neg")).cast("decimal(38,0)")
    agg = per_bin.groupBy(*by).agg(F.sum("pos").cast("long").alias("positives"),
                                   F.sum("neg").cast("long").alias("negatives"),
                                   F.sum(pairs).alias("__pairs2"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__pairs2").cast("double") / (F.lit(2.0) * F.col("positives") * F.col("negatives")))
    return agg.select(*by, "positives", "negatives", auc.alias("roc_auc_approx"))


def roc_curve(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One point per group and distinct score t: rows scoring exactly t, and the true and
    false positive rates of the rule ``score >= t``. Groups without both classes are left
    out."""
    counts = score_counts(df, by, score, label).where(F.col("pos") + F.col("neg") > 0)
    cum = cumulative_by_score(counts, by, score, ["pos", "neg"], descending=True)
    return cum.where((F.col("all_pos") > 0) & (F.col("all_neg") > 0)).select(
        *by,
        F.col(score).alias("threshold"),
        (F.col("pos") + F.col("neg")).cast("long").alias("rows_at"),
        ((F.col("before_pos") + F.col("pos")) / F.col("all_pos")).alias("tpr"),
        ((F.col("before_neg") + F.col("neg")) / F.col("all_neg")).alias("fpr"),
    )


def best_threshold(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """The score t of each group whose rule ``score >= t`` has the greatest sum of sensitivity
    and specificity; of tied scores the highest. Groups without both classes are left out."""
    cum = cumulative_by_score(score_counts(df, by, score, label), by, score, ["pos", "neg", "rows"], descending=True)
    found, wrong = F.col("before_pos") + F.col("pos"), F.col("before_neg") + F.col("neg")
    # Sensitivity less the false positive rate, times both class sizes: exact integers.
    gain = found.cast("decimal(19,0)") * F.col("all_neg") - wrong.cast("decimal(19,0)") * F.col("all_pos")
    best = (cum.where((F.col("all_pos") > 0) & (F.col("all_neg") > 0)).groupBy(*by)
            .agg(F.max(F.struct(gain.alias("gain"), F.col(score).alias("threshold"), found.alias("found"), wrong.alias("wrong"),
                                (F.col("before_rows") + F.col("rows")).alias("flagged"), "all_pos", "all_neg")).alias("b")))
    return best.select(*by, "b.threshold", (F.col("b.found") / F.col("b.all_pos")).alias("sensitivity"),
                       ((F.col("b.all_neg") - F.col("b.wrong")) / F.col("b.all_neg")).alias("specificity"), "b.flagged",
                       (F.col("b.all_pos") - F.col("b.found")).alias("missed"))


# ---------------------------------------------------------------------------------------
# Training histories
# ---------------------------------------------------------------------------------------

def best_metrics(history: DataFrame, by: Sequence[str] = ("run_id",), digits: int = 4) -> DataFrame:
    """Epochs, greatest accuracies and least losses per run, each taken on its own and
    ignoring nulls and NaN."""
    def clean(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    agg = history.groupBy(*by).agg(
        F.countDistinct("epoch").cast("long").alias("epochs"),
        F.max(clean("accuracy")).alias("best_accuracy"),
        F.max(clean("val_accuracy")).alias("best_val_accuracy"),
        F.min(clean("loss")).alias("min_loss"),
        F.min(clean("val_loss")).alias("min_val_loss"),
    )
    return agg.select(*by, "epochs", *[round_half_even(c, digits).alias(c) for c in
                                       ["best_accuracy", "best_val_accuracy", "min_loss", "min_val_loss"]])
