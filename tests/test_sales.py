import datetime as dt

import pytest
from pyspark.sql import functions as F

from featureworks.functions import dates as D
from featureworks.functions.rounding import round_half_even
from featureworks.plans import sales
from tests.oracle import assert_same

CASES = [
    (sales.line_measures, sales.LINE_MEASURES_SQL),
    (sales.running_totals_global, sales.RUNNING_TOTALS_SQL),
    (sales.running_totals_by_branch, sales.RUNNING_TOTALS_BY_BRANCH_SQL),
    (sales.date_dimension, sales.DATE_DIMENSION_SQL),
    (sales.monthly_branch_summary, sales.MONTHLY_BRANCH_SUMMARY_SQL),
    (sales.weekly_product_line, sales.WEEKLY_PRODUCT_LINE_SQL),
    (sales.payment_mix, sales.PAYMENT_MIX_SQL),
    (sales.invoice_conflicts, sales.INVOICE_CONFLICTS_SQL),
    (sales.late_arrivals, sales.LATE_ARRIVALS_SQL),
    (sales.top_product_lines_per_city, sales.TOP_PRODUCT_LINES_PER_CITY_SQL),
    (sales.data_quality_report, sales.DATA_QUALITY_REPORT_SQL),
    (sales.raw_ingest, sales.RAW_INGEST_SQL),
    (sales.latest_upsert, sales.LATEST_UPSERT_SQL),
    (sales.hourly_profile, sales.HOURLY_PROFILE_SQL),
    (sales.month_restatement, sales.MONTH_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_rounding_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 1.01, 2.68, 0.0]


def test_dates(spark):
    df = spark.createDataFrame([("12/30/2019",), ("1/5/2020",), ("2/30/2020",), ("2020-01-05",), (" 1/5/2020",),
                                ("13/1/2020",), ("1/5/20",), (None,)], "s string")
    rows = df.select("s", D.is_valid_sale_date("s").alias("ok"), D.parse_sale_date("s").alias("d")).collect()
    ok = {r.s: r.ok for r in rows}
    assert ok == {"12/30/2019": True, "1/5/2020": True, "2/30/2020": False, "2020-01-05": False,
                  " 1/5/2020": False, "13/1/2020": False, "1/5/20": False, None: False}
    r = spark.createDataFrame([("12/30/2019",)], "s string").select(
        D.iso_week(D.parse_sale_date("s")).alias("w"), D.iso_week_year(D.parse_sale_date("s")).alias("y"),
        D.month_name(D.parse_sale_date("s")).alias("m"), D.calendar_year(D.parse_sale_date("s")).alias("cy")).first()
    assert (r.w, r.y, r.m, r.cy) == (1, 2020, "December", 2019)


def test_running_totals_null_term_and_order(spark):
    from featureworks.operators.running import running_totals
    df = spark.createDataFrame(
        [("a", dt.date(2019, 1, 2), 10), ("b", dt.date(2019, 1, 10), None), ("c", dt.date(2019, 1, 10), 5),
         ("d", None, 1)], "k string, d date, q int")
    out = running_totals(df, "d", "k", {"cq": F.col("q")}, integer_terms=["cq"]).orderBy("position").collect()
    assert [(r.k, r.position, r.cq) for r in out] == [("a", 1, 10), ("b", 2, None), ("c", 3, 15), ("d", 4, 16)]


def test_running_totals_split_hot_day_matches_plain_window(spark):
    """A day far above the bucket size is cut into ranges; results equal one window."""
    from pyspark.sql import Window

    from featureworks.operators.running import running_totals
    rows = [(f"{i:05d}", dt.date(2020, 1, 1 + (i % 3 == 0)), i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, d date, q int")
    got = running_totals(df, "d", "k", {"cq": F.col("q")}, buckets=60, integer_terms=["cq"])
    w = Window.orderBy("d", "k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cq", F.sum("q").over(w)).withColumn("position", F.row_number().over(Window.orderBy("d", "k")))
    assert sorted(got.select("k", "position", "cq").collect()) == sorted(want.select("k", "position", "cq").collect())


def test_quantiles_within_rank_error(spark, sf001):
    import duckdb
    got = {r.branch: r for r in sales.branch_rating_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW market_sales AS SELECT * FROM read_parquet('{sf001}/market_sales.parquet')")
    cur = con.execute("""SELECT branch, rating FROM market_sales
        QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1""").fetchall()
    by = {}
    for b, r in cur:
        if r is not None:
            by.setdefault(b, []).append(r)
    for b, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[b].ratings == n
        for p, v in ((0.25, got[b].q1), (0.5, got[b].median), (0.75, got[b].q3)):
            import math
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_distinct_invoices_estimate_within_5pct(spark, sf001):
    got = sales.distinct_invoices_approx(spark, sf001)
    raw = sales.with_sale_day(sales.raw_sales(spark, sf001)).where(F.col("sale_day").isNotNull())
    exact = raw.groupBy("branch", F.year("sale_day").alias("year"), F.month("sale_day").alias("month")).agg(
        F.countDistinct("invoice_id").alias("n"))
    joined = got.join(exact, ["branch", "year", "month"]).collect()
    assert len(joined) == got.count() == exact.count()
    assert all(abs(r.distinct_invoices - r.n) <= 0.05 * r.n for r in joined)


def test_report_and_csv_round_trip(spark, tiny, tmp_path):
    from featureworks.sources.tables import csv_scan, csv_sink_monthly
    report = sales.report_frame(sales.current_invoices(sales.raw_sales(spark, tiny)))
    assert len(report.columns) == 25 and report.columns[6] == "Price incl. Tax"
    path = csv_sink_monthly(report, str(tmp_path), dt.date(2022, 12, 19))
    assert path.endswith("output_December.csv")
    back = csv_scan(spark, path, schema=report.schema)
    assert back.count() == report.count()
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)


def test_report_is_in_date_order_with_running_quantity(spark, tiny):
    rows = sales.report_frame(sales.current_invoices(sales.raw_sales(spark, tiny))).collect()
    dates = [r["Date"] for r in rows]
    known = [d for d in dates if d is not None]
    assert known == sorted(known) and all(d is None for d in dates[len(known):])
    total = 0
    for r in rows:
        if r["Quantity"] is not None:
            total += r["Quantity"]
            assert r["Cum. Quantity"] == total
        else:
            assert r["Cum. Quantity"] is None


def test_customer_mix_adds_up_to_monthly_summary(spark, odd):
    mix = sales.customer_mix(spark, odd).groupBy("branch", "year", "month").agg(F.sum("invoices").alias("invoices"))
    months = sales.monthly_branch_summary(spark, odd).select("branch", "year", "month", "invoices")
    assert sorted(map(str, mix.collect())) == sorted(map(str, months.collect()))


def test_csv_lines_keep_quotes_commas_breaks_and_blanks(spark, tmp_path):
    # Made-up till lines with awkward text.
    (tmp_path / "lines.csv").write_text(
        ",".join(f.name for f in sales.MARKET_SALES.fields) + "\n"
        '1,"a,""b""\\"," x ","two\nlines",,é,1.25,3,9,9,1/5/2020,09:59,Cash,9,5.5,9,7.5,2020-01-05T10:00:00.123456Z\n')
    row = sales.sales_from_csv(spark, str(tmp_path)).first()
    assert (row.branch, row.city, row.customer_type, row.gender) == ('a,"b"\\', " x ", "two\nlines", None)
    assert (row.unit_price, row.tax_percentage, row.quantity, row.loaded_at.microsecond) == (1.25, 5, 3, 123456)
    assert not set(sales.SOURCE_TOTALS) & set(row.asDict())


def test_a_crowded_day_is_cut_into_even_ranges(spark):
    from featureworks.operators.running import order_ranges, running_totals

    # Made-up invoice ids that all begin alike, on one day.
    day = spark.range(20_000).select(F.lit(dt.date(2020, 1, 5)).alias("day"), F.format_string("008-%02d-%04d", F.col("id") % 100, F.floor(F.col("id") / 100)).alias("invoice"))
    sizes = [r["count"] for r in order_ranges(day, ["day", "invoice"], 10).groupBy("__range").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 2 * 20_000 / 10
    totals = running_totals(day, "day", "invoice", {"n": F.lit(1)}, buckets=10, integer_terms=["n"])
    assert totals.where("n != position").count() == 0 and totals.agg(F.max("n")).first()[0] == 20_000


def test_report_moves_its_lines_once_for_sums_and_order(spark, tiny):
    report = sales.report_frame(sales.current_invoices(sales.raw_sales(spark, tiny)))
    plan = report._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange rangepartitioning" in line or "Exchange hashpartitioning" in line]
    # The lines move by range; the hashed exchange holds the totals of the ranges.
    assert sorted("range" if "Exchange rangepartitioning(__range" in line else "hash" for line in exchanges) == ["hash", "range"]
