import pytest
from pyspark.sql import functions as F

from featureworks.operators import metrics as MT
from featureworks.plans import models
from tests.oracle import assert_same

CASES = [
    (models.model_accuracy, models.MODEL_ACCURACY_SQL),
    (models.model_confusion_counts, models.MODEL_CONFUSION_COUNTS_SQL),
    (models.model_weighted_precision, models.MODEL_WEIGHTED_PRECISION_SQL),
    (models.model_weighted_f1, models.MODEL_WEIGHTED_F1_SQL),
    (models.model_roc_auc, models.MODEL_ROC_AUC_SQL),
    (models.model_cross_entropy, models.MODEL_CROSS_ENTROPY_SQL),
    (models.model_screening_threshold, models.MODEL_SCREENING_THRESHOLD_SQL),
    (models.model_roc_curve, models.MODEL_ROC_CURVE_SQL),
    (models.model_metrics_report, models.MODEL_METRICS_REPORT_SQL),
    (models.training_best_metrics, models.TRAINING_BEST_METRICS_SQL),
    (models.model_calibration, models.MODEL_CALIBRATION_SQL),
    (models.model_auc_by_age_band, models.MODEL_AUC_BY_AGE_BAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _hand(spark):
    labels = [1, 1, 0, 0, 0, 0, 0]
    preds = [1, 0, 0, 0, 0, 1, 1]
    return spark.createDataFrame([("r", i, l, float(p)) for i, (l, p) in enumerate(zip(labels, preds))],
                                 "run_id string, row_id long, label int, prediction double")


def test_hand_worked_label_metrics(spark):
    df = _hand(spark)
    assert MT.accuracy(df, ["run_id"]).first().accuracy == 0.5714
    w = MT.weighted_scores(MT.confusion_counts(df, ["run_id"]), ["run_id"]).first()
    assert round(w.weighted_precision, 4) == 0.6310
    assert round(w.weighted_f1, 4) == 0.5905
    assert round(w.weighted_recall, 4) == 0.5714


def test_hand_worked_auc_and_log_loss(spark):
    scores = [0.9, 0.7, 0.7, 0.4, 0.2, 0.1]
    labels = [1, 0, 1, 1, 0, 0]
    df = spark.createDataFrame([("r", s, l) for s, l in zip(scores, labels)], "run_id string, score double, label int")
    assert MT.roc_auc(df, ["run_id"]).first().roc_auc == 0.8333
    assert abs(MT.roc_auc_binned(df, ["run_id"]).first().roc_auc_approx - 0.8333) < 0.01
    ce = spark.createDataFrame([("r", 1, [0.5, 0.5])], "run_id string, label int, probability array<double>")
    assert MT.cross_entropy(ce, ["run_id"]).first().cross_entropy == 0.6931


def test_one_hot_labels_give_the_same_log_loss(spark):
    rows = [("r", 0, [0.7, 0.2, 0.1]), ("r", 2, [0.3, 0.3, 0.4]), ("r", 1, [0.5, 0.0, 0.5]), ("r", None, [1.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "run_id string, label int, probability array<double>")
    one_hot = df.withColumn("label", F.when(F.col("label").isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: (i == F.col("label")).cast("float"))))
    want = MT.cross_entropy(df, ["run_id"], digits=None).first()
    assert want.rows == 3 and MT.cross_entropy(one_hot, ["run_id"], digits=None).first() == want


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("r", 0.3, 1), ("r", 0.6, 1)], "run_id string, score double, label int")
    assert MT.roc_auc(df, ["run_id"]).first().roc_auc is None


def test_binned_auc_close_to_exact_on_clustered_scores(spark):
    """Scores packed into a narrow range still get quantile thresholds, not equal-width bins."""
    rows = [("r", 0.5 + (i % 997) * 1e-6, int((i * 7919) % 11 < 4 + (i % 997) * 3 // 997)) for i in range(20000)]
    df = spark.createDataFrame(rows, "run_id string, score double, label int")
    exact = MT.roc_auc(df, ["run_id"], digits=None).first().roc_auc
    approx = MT.roc_auc_binned(df, ["run_id"]).first().roc_auc_approx
    assert abs(exact - approx) < 0.01


def test_binned_auc_matches_exact_on_table(spark, sf001):
    exact = {r.run_id: r.roc_auc for r in models.model_roc_auc(spark, sf001).collect()}
    approx = {r.run_id: r.roc_auc_approx for r in models.model_roc_auc_binned(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(exact[k] - approx[k]) < 0.01 for k in exact)


def test_matches_mllib_evaluators(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    rows = models.scored_rows(spark, sf001).where(F.col("prediction").isNotNull() & F.col("score").isNotNull())
    run = rows.select("run_id").first().run_id
    one = rows.where(F.col("run_id") == run).withColumn("label_d", F.col("label").cast("double"))
    acc = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction", metricName="accuracy").evaluate(one)
    wp = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction",
                                           metricName="weightedPrecision").evaluate(one)
    auc = BinaryClassificationEvaluator(labelCol="label_d", rawPredictionCol="score", numBins=0).evaluate(one)
    assert MT.accuracy(one, ["run_id"], digits=None).first().accuracy == pytest.approx(acc)
    w = MT.weighted_scores(MT.confusion_counts(one, ["run_id"]), ["run_id"]).first()
    assert w.weighted_precision == pytest.approx(wp)
    assert MT.roc_auc(one, ["run_id"], digits=None).first().roc_auc == pytest.approx(auc)
