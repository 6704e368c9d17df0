"""ROC areas from small, mergeable summaries of scores.

A summary holds the number of positive and negative rows and a quantile sketch of the scores of each.
Its size doesn't grow with the rows, and the summaries of any set of days can be merged, so
old scores needn't be read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.metrics import roc_auc

#: Ranks in a merged sketch are off by about 0.3% of its rows. A summary takes some 20 KB at most.
SKETCH_SIZE = 1000
#: Scores of each class that stand for a sketch when the area is computed.
POINTS = 1000
COUNTS, SKETCHES = ("positives", "negatives"), ("positive_scores", "negative_scores")


def summarise_scores(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One summary per group of ``by``. Rows without a score or a label of 0 or 1 are left out."""
    rows = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isin(0, 1))
    of_class = {name: F.when(F.col(label) == value, F.col(score)) for name, value in zip(COUNTS, (1, 0))}
    return rows.groupBy(*by).agg(
        *[F.count(scores).alias(name) for name, scores in of_class.items()],
        *[F.kll_sketch_agg_double(scores, SKETCH_SIZE).alias(name) for name, scores in zip(SKETCHES, of_class.values())])


def merged_roc_auc(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """``positives``, ``negatives`` and the estimated ``roc_auc`` of each group's merged summaries.

    The area is null when a class is missing. Ties count half.
    """
    merged = summaries.groupBy(*by).agg(*[F.sum(c).alias(c) for c in COUNTS],
                                        *[F.kll_merge_agg_double(s).alias(s) for s in SKETCHES])

    def points(count: str, sketch: str, label: int) -> Column:
        ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
        scores = F.when(F.col(count) > 0, F.kll_sketch_get_quantile_double(sketch, ranks))
        return F.transform(scores, lambda s: F.struct(s.alias("score"), F.lit(label).alias("label")))

    both = merged.where((F.col("positives") > 0) & (F.col("negatives") > 0))
    rows = both.select(*by, F.inline(F.concat(*[points(c, s, label) for c, s, label in zip(COUNTS, SKETCHES, (1, 0))])))
    areas = roc_auc(rows, by, digits=None).select(*by, "roc_auc")
    return merged.select(*by, *COUNTS).join(areas, list(by), "left")
