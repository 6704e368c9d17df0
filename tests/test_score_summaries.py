"""ROC areas from stored summaries against exact ones over all rows of a window."""

import random

from pyspark.sql import functions as F

from featureworks.operators import metrics as MT
from featureworks.plans import models

SCHEMA = "run_id string, day int, score double, label int"


def made_scores():
    """Made-up scores of three runs: many ties, rare positives, one run with a single class, and unusable rows."""
    rng = random.Random(2)
    rows = [("a", rng.randint(1, 12), round(rng.betavariate(1 + y, 3), 2), y) for y in [0] * 9000 + [1] * 500]
    rows += [("b", rng.choice([2, 11]), rng.random(), y) for y in (0, 0, 0, 1, 1)] + [("c", 5, 0.5, 0)]
    return rows + [("a", 1, None, 1), ("a", 1, float("nan"), 0), ("a", 1, 0.5, None)]


def test_recent_areas_are_close_to_exact_ones(spark, tmp_path):
    rows = spark.createDataFrame(made_scores(), SCHEMA)
    path = str(tmp_path / "summaries")
    for days in ([7, 3], [1, 2, 12, 4], [5, 6, 8, 9, 10, 11], [3]):  # late days, and one that comes again
        models.store_day_summaries(rows.where(F.col("day").isin(days)), path)
    stored = spark.read.parquet(path)
    assert stored.select(F.max(F.length("negative_scores"))).first()[0] < 20_000
    got = {(r.run_id, r.day): r for r in models.recent_roc_auc(stored, 12).collect()}
    usable = rows.where("score IS NOT NULL AND NOT isnan(score) AND label IS NOT NULL")
    window = usable.withColumn("day", F.explode(F.sequence("day", F.least(F.col("day") + 6, F.lit(12)))))
    want = MT.roc_auc(window, ["run_id", "day"], digits=None).collect()
    assert len(want) == len(got)
    for r in want:
        other = got[r.run_id, r.day]
        assert (other.positives, other.negatives) == (r.positives, r.negatives)
        assert (other.roc_auc is None) == (r.roc_auc is None)
        assert r.roc_auc is None or abs(other.roc_auc - r.roc_auc) < 0.005
