"""Physical-plan properties: hot paths stay in the JVM and scans read only needed columns."""

from featureworks.plans import models, posts, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_features_have_no_python_udf(spark, tiny):
    plan = _plan(posts.post_text_features(spark, tiny))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_metrics_have_no_python_udf(spark, tiny):
    for df in (models.model_metrics_report(spark, tiny), models.model_roc_curve(spark, tiny)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_measures_scan_only_needed_columns(spark, tiny):
    plan = sales.line_measures(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "tax_5pct" not in plan and "gross_income" not in plan and "city" not in plan


def test_dedup_combines_before_the_shuffle(spark, tiny):
    plan = _plan(sales.current_invoices(sales.raw_sales(spark, tiny), ["unit_price"]))
    # A partial aggregate sits below the exchange, so repeats of one key are merged map-side.
    assert plan.count("partial_max") >= 1
