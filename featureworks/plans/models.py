"""Evaluation jobs over held-out model scores (``model_scores``) and training histories.

*Scored rows* are ``model_scores`` rows with whole repeats counted once (``run_id`` and
``row_id`` identify a row). Each metric then leaves out rows lacking what it needs: a
label always, plus the prediction or the probability list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.rounding import round_half_even
from featureworks.operators import metrics as MT
from featureworks.operators.dedup import latest_per_key, one_per_key
from featureworks.operators.score_summaries import COUNTS, SKETCHES, merged_roc_auc, summarise_scores
from featureworks.operators.table import drop_missing
from featureworks.session import materialize
from featureworks.sources.tables import read_table

BY_RUN = ["run_id"]


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with a label; ``score`` is P(class 1)."""
    raw = read_table(spark, data_dir, "model_scores")
    rows = drop_missing(raw.dropDuplicates(["run_id", "row_id"]), ["label"])
    return rows.withColumn("score", MT.positive_score("probability"))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.accuracy(scored_rows(spark, data_dir), BY_RUN)


def model_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.confusion_counts(scored_rows(spark, data_dir), BY_RUN)


def model_weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    w = MT.weighted_scores(MT.confusion_counts(scored_rows(spark, data_dir), BY_RUN), BY_RUN)
    return w.select("run_id", "rows", round_half_even("weighted_precision", 4).alias("weighted_precision"))


def model_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    w = MT.weighted_scores(MT.confusion_counts(scored_rows(spark, data_dir), BY_RUN), BY_RUN)
    return w.select("run_id", "rows", round_half_even("weighted_f1", 4).alias("weighted_f1"))


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.roc_auc(scored_rows(spark, data_dir), BY_RUN)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted risk and the share of strokes, from the lowest to the highest tenth of each run's scores."""
    groups = MT.calibration(scored_rows(spark, data_dir), BY_RUN)
    return groups.select("run_id", "risk_group", "rows", "min_score", "max_score", "mean_score",
                         F.col("positives").alias("strokes"), (F.col("positives") / F.col("rows")).alias("stroke_rate"))


def model_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.roc_auc_binned(scored_rows(spark, data_dir), BY_RUN)


SUMMARY_KEY = ["run_id", "day"]


def store_day_summaries(rows: DataFrame, path: str) -> None:
    """Add the summary of each run and ``day`` in ``rows`` (scored rows) to the table at ``path``.

    A delivery holds all rows of its days. One that comes again takes the place of the earlier one.
    """
    summaries = summarise_scores(rows, SUMMARY_KEY)
    summaries.withColumn("delivered_at", F.current_timestamp()).write.mode("append").parquet(path)


def recent_roc_auc(summaries: DataFrame, last_day: int, days: int = 7) -> DataFrame:
    """ROC area of each run over every day up to ``last_day`` and the ``days - 1`` before it.

    Only the stored summaries are read, whatever order their days arrived in. Days without a scored row in
    their window have no row.
    """
    current = latest_per_key(summaries, SUMMARY_KEY, "delivered_at")
    until = F.explode(F.sequence(F.col("day"), F.least(F.col("day") + days - 1, F.lit(last_day)))).alias("day")
    windows = current.where(F.col("day") <= last_day).select("run_id", until, *COUNTS, *SKETCHES)
    return merged_roc_auc(windows, SUMMARY_KEY)


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.roc_curve(scored_rows(spark, data_dir), BY_RUN)


def model_screening_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score cut-off at which each run best separates the two classes. Strokes are rare, so
    a cut-off of 0.5 would miss most of them."""
    return MT.best_threshold(scored_rows(spark, data_dir), BY_RUN)


def model_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.cross_entropy(scored_rows(spark, data_dir), BY_RUN)


def model_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision, recall and F1, ROC area and log loss per run."""
    rows = materialize(scored_rows(spark, data_dir))  # five metrics read it
    runs = rows.groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    acc = MT.accuracy(rows, BY_RUN).select("run_id", "accuracy")
    w = MT.weighted_scores(MT.confusion_counts(rows, BY_RUN), BY_RUN).select(
        "run_id", *[round_half_even(c, 4).alias(c) for c in ["weighted_precision", "weighted_recall", "weighted_f1"]])
    auc = MT.roc_auc(rows, BY_RUN).select("run_id", "roc_auc")
    ce = MT.cross_entropy(rows, BY_RUN).select("run_id", "cross_entropy")
    out = runs.join(acc, BY_RUN, "left").join(w, BY_RUN, "left").join(auc, BY_RUN, "left").join(ce, BY_RUN, "left")
    return out.select("run_id", "rows", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
                      "roc_auc", "cross_entropy")


def training_best_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "train_history").dropDuplicates(["run_id", "epoch"])
    return MT.best_metrics(history)



def age_band(age: str = "age") -> F.Column:
    """'0-17', '18-39', '40-59', '60+', or 'unknown' for a null or negative age."""
    a = F.col(age)
    return (F.when(a.isNull() | F.isnan(a) | (a < 0), F.lit("unknown"))
            .when(a < 18, F.lit("0-17")).when(a < 40, F.lit("18-39")).when(a < 60, F.lit("40-59"))
            .otherwise(F.lit("60+")))


def model_auc_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per run within patient age bands (scores joined to patients by id)."""
    patients = one_per_key(read_table(spark, data_dir, "stroke_patients").select("id", "age"), ["id"])
    rows = scored_rows(spark, data_dir).join(patients, F.col("row_id") == F.col("id"), "inner")
    rows = rows.withColumn("age_band", age_band())
    return MT.roc_auc(rows, ["run_id", "age_band"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_SCORED = """
s AS (SELECT DISTINCT ON (run_id, row_id) * FROM model_scores),
r AS (SELECT *, CASE WHEN len(probability) >= 2 THEN probability[2] END AS score FROM s WHERE label IS NOT NULL)"""

MODEL_ACCURACY_SQL = f"""
WITH {_SCORED}
SELECT run_id, count(*)::BIGINT AS rows,
       round_even(avg(CASE WHEN label::DOUBLE = prediction THEN 1 ELSE 0 END) * 10000, 0) / 10000 AS accuracy
FROM r WHERE prediction IS NOT NULL GROUP BY run_id
"""

MODEL_CONFUSION_COUNTS_SQL = f"""
WITH {_SCORED}
SELECT run_id, label::INTEGER AS label, prediction::INTEGER AS prediction, count(*)::BIGINT AS rows
FROM r WHERE prediction IS NOT NULL GROUP BY ALL
"""

_WEIGHTED = f"""
WITH {_SCORED},
c AS (SELECT run_id, label::INTEGER AS label, prediction::INTEGER AS prediction, count(*) AS n
      FROM r WHERE prediction IS NOT NULL GROUP BY ALL),
sup AS (SELECT run_id, label, sum(n) AS support FROM c GROUP BY ALL),
pre AS (SELECT run_id, prediction AS label, sum(n) AS predicted FROM c GROUP BY ALL),
cor AS (SELECT run_id, label, sum(n) AS correct FROM c WHERE label = prediction GROUP BY ALL),
k AS (SELECT sup.run_id, sup.label, support, coalesce(predicted, 0) AS predicted, coalesce(correct, 0) AS correct
      FROM sup LEFT JOIN pre USING (run_id, label) LEFT JOIN cor USING (run_id, label)),
m AS (SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS p, correct / support AS rc,
             support / sum(support) OVER (PARTITION BY run_id) AS w FROM k),
f AS (SELECT *, CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END AS f1 FROM m)"""

MODEL_WEIGHTED_PRECISION_SQL = _WEIGHTED + """
SELECT run_id, sum(support)::BIGINT AS rows, round_even(sum(w * p) * 10000, 0) / 10000 AS weighted_precision
FROM f GROUP BY run_id
"""

MODEL_WEIGHTED_F1_SQL = _WEIGHTED + """
SELECT run_id, sum(support)::BIGINT AS rows, round_even(sum(w * f1) * 10000, 0) / 10000 AS weighted_f1
FROM f GROUP BY run_id
"""

_AUC_BODY = """
c AS (SELECT {by}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM {src} WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1) GROUP BY ALL),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {by} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT {by}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
             sum(pos::HUGEINT * (2 * below + neg)) AS pairs2 FROM b GROUP BY ALL)
SELECT {by}, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN round_even(pairs2::DOUBLE / (2.0 * positives * negatives) * 10000, 0) / 10000 END AS roc_auc
FROM a"""

MODEL_ROC_AUC_SQL = f"WITH {_SCORED}," + _AUC_BODY.format(by="run_id", src="r")

MODEL_CALIBRATION_SQL = f"""
WITH {_SCORED},
k AS (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY run_id ORDER BY score) - 1) // count(*) OVER (PARTITION BY run_id))::INTEGER
                AS risk_group
      FROM r WHERE score IS NOT NULL AND NOT isnan(score))
SELECT run_id, risk_group, count(*)::BIGINT AS rows, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       count(*) FILTER (WHERE label = 1)::BIGINT AS strokes, count(*) FILTER (WHERE label = 1) / count(*) AS stroke_rate
FROM k GROUP BY ALL
"""

MODEL_AUC_BY_AGE_BAND_SQL = f"""
WITH {_SCORED},
p AS (SELECT DISTINCT ON (id) id, age FROM stroke_patients),
j AS (SELECT r.*, CASE WHEN p.age IS NULL OR isnan(p.age) OR p.age < 0 THEN 'unknown' WHEN p.age < 18 THEN '0-17'
                       WHEN p.age < 40 THEN '18-39' WHEN p.age < 60 THEN '40-59' ELSE '60+' END AS age_band
      FROM r JOIN p ON r.row_id = p.id),""" + _AUC_BODY.format(by="run_id, age_band", src="j")

MODEL_CROSS_ENTROPY_SQL = f"""
WITH {_SCORED},
q AS (SELECT run_id, CASE WHEN label >= 0 AND label < len(probability) THEN probability[label + 1] END AS p
      FROM r WHERE probability IS NOT NULL)
SELECT run_id, count(*)::BIGINT AS rows,
       round_even(avg(-ln(least(greatest(p, 1e-7), 1 - 1e-7))) * 10000, 0) / 10000 AS cross_entropy
FROM q WHERE p IS NOT NULL AND NOT isnan(p) GROUP BY run_id
"""

MODEL_ROC_CURVE_SQL = f"""
WITH {_SCORED},
c AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM r WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1) GROUP BY ALL),
t AS (SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
              sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
              sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N FROM c)
SELECT run_id, score AS threshold, (pos + neg)::BIGINT AS rows_at, tp / P AS tpr, fp / N AS fpr
FROM t WHERE P > 0 AND N > 0
"""

MODEL_SCREENING_THRESHOLD_SQL = f"""
WITH {_SCORED},
c AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg, count(*) AS n
      FROM r WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
t AS (SELECT run_id, score, sum(pos) OVER down AS tp, sum(neg) OVER down AS fp, sum(n) OVER down AS flagged,
             sum(pos) OVER (PARTITION BY run_id) AS p, sum(neg) OVER (PARTITION BY run_id) AS q
      FROM c WINDOW down AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, score AS threshold, tp / p AS sensitivity, (q - fp) / q AS specificity,
       flagged::BIGINT AS flagged, (p - tp)::BIGINT AS missed
FROM t WHERE p > 0 AND q > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tp * q - fp * p DESC, score DESC) = 1
"""

TRAINING_BEST_METRICS_SQL = """
WITH h AS (SELECT DISTINCT ON (run_id, epoch) * FROM train_history)
SELECT run_id, count(DISTINCT epoch)::BIGINT AS epochs,
       round_even(max(accuracy) FILTER (WHERE NOT isnan(accuracy)) * 10000, 0) / 10000 AS best_accuracy,
       round_even(max(val_accuracy) FILTER (WHERE NOT isnan(val_accuracy)) * 10000, 0) / 10000 AS best_val_accuracy,
       round_even(min(loss) FILTER (WHERE NOT isnan(loss)) * 10000, 0) / 10000 AS min_loss,
       round_even(min(val_loss) FILTER (WHERE NOT isnan(val_loss)) * 10000, 0) / 10000 AS min_val_loss
FROM h GROUP BY run_id
"""

MODEL_METRICS_REPORT_SQL = f"""
WITH base AS (WITH {_SCORED} SELECT run_id, count(*)::BIGINT AS rows FROM r GROUP BY run_id),
acc AS ({MODEL_ACCURACY_SQL}),
wt AS ({_WEIGHTED}
       SELECT run_id, round_even(sum(w * p) * 10000, 0) / 10000 AS weighted_precision,
              round_even(sum(w * rc) * 10000, 0) / 10000 AS weighted_recall,
              round_even(sum(w * f1) * 10000, 0) / 10000 AS weighted_f1 FROM f GROUP BY run_id),
auc AS ({MODEL_ROC_AUC_SQL}),
ce AS ({MODEL_CROSS_ENTROPY_SQL})
SELECT base.run_id, base.rows, acc.accuracy, wt.weighted_precision, wt.weighted_recall, wt.weighted_f1,
       auc.roc_auc, ce.cross_entropy
FROM base LEFT JOIN acc ON acc.run_id = base.run_id LEFT JOIN wt ON wt.run_id = base.run_id
     LEFT JOIN auc ON auc.run_id = base.run_id LEFT JOIN ce ON ce.run_id = base.run_id
"""
