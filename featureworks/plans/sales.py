"""Retail sales jobs over the raw till lines (``market_sales``).

Most reports work on *current invoices*: for each ``invoice_id`` the line loaded last
(re-sent invoices carry corrected quantities; whole repeated lines count once). Sale dates
arrive as ``M/d/yyyy`` text and are validated strictly; reports that need a calendar field
leave invalid dates out.

Every job takes ``(spark, data_dir)``, reads its tables with declared schemas and returns a
DataFrame. Money sums are exact decimals rounded half to even at the end, so results do
not depend on partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.functions import dates as D
from featureworks.functions import sales as M
from featureworks.functions.rounding import exact, round_decimal_half_even, round_half_even
from featureworks.operators.dedup import latest_per_key
from featureworks.operators.running import running_totals
from featureworks.operators.table import drop_columns, replace_values, with_constant
from featureworks.session import job_folder, run_folder
from featureworks.sources.schemas import MARKET_SALES
from featureworks.sources.tables import csv_scan, csv_sink_monthly, read_table, write_table

RAW_COLUMNS = [f.name for f in MARKET_SALES.fields]
LATE_AFTER_DAYS = 7  # an invoice is late when it arrives more than a week after the sale


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_sales")


def current_invoices(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``invoice_id``: the version with the greatest ``loaded_at``.

    With ``columns``, only those (plus the key and load time) are carried, so the scan
    reads just them; rows tied on (invoice_id, loaded_at) are whole copies, so the kept
    values are the same either way.
    """
    if columns is not None:
        raw = raw.select(*dict.fromkeys(["invoice_id", "loaded_at", *columns]))
    return latest_per_key(raw, ["invoice_id"], "loaded_at")


def with_sale_day(df: DataFrame) -> DataFrame:
    """Adds ``sale_day`` (the parsed date, null when the text is not a valid M/d/yyyy)."""
    return df.withColumn("sale_day", D.parse_sale_date("sale_date"))


def _valid_current(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    cur = current_invoices(raw_sales(spark, data_dir), ["sale_date", *columns])
    return with_sale_day(cur).where(F.col("sale_day").isNotNull())


def _market_term() -> F.Column:
    return M.market_total("unit_price", "quantity")


def _profit_term() -> F.Column:
    return M.line_profit("unit_price", "gross_margin_pct", "quantity")


def _money(col: F.Column) -> F.Column:
    """Exact sum of a double term, rounded to cents half to even."""
    return round_decimal_half_even(F.sum(exact(col)), 2)


# ---------------------------------------------------------------------------------------
# Per-line measures and running totals
# ---------------------------------------------------------------------------------------

def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, tax, revenue, cost and profit of every current invoice, with the report's
    formulas, computed unrounded in dependency order and rounded to cents at the end."""
    cur = current_invoices(raw_sales(spark, data_dir), ["unit_price", "quantity", "gross_margin_pct"])
    m = cur.select(
        "invoice_id", "unit_price", "quantity", "gross_margin_pct",
    ).withColumn("price_incl_tax", M.price_incl_tax("unit_price"))
    m = m.withColumn("customer_total", M.customer_total("price_incl_tax", "quantity"))
    m = m.withColumn("market_total", M.market_total("unit_price", "quantity"))
    m = m.withColumn("unit_profit", M.unit_profit("unit_price", "gross_margin_pct"))
    m = m.withColumn("cogs", M.cost_of_goods("unit_price", "unit_profit", "quantity"))
    m = m.withColumn("profit", M.profit("market_total", "cogs"))
    m = m.withColumn("tax_total", M.tax_total("customer_total"))
    measures = ["price_incl_tax", "customer_total", "market_total", "unit_profit", "cogs", "profit", "tax_total"]
    return m.select("invoice_id", *[round_half_even(c, 2).alias(c) for c in measures])


def exact_running_totals(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` with ``position`` and the exact running totals in order of sale day and invoice id."""
    return running_totals(
        df,
        order_date="sale_day",
        tiebreak="invoice_id",
        terms={
            "cum_quantity": F.col("quantity"),
            "cum_sales": _market_term(),
            "cum_profit": _profit_term(),
        },
        partition_by=partition_by,
        integer_terms=["cum_quantity"],
    )


def summed_terms(df: DataFrame, by: list[str]) -> DataFrame:
    """The number of rows (``position``) and exact sums that running totals over each group end with."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("position"), total(F.col("quantity").cast("long")).alias("cum_quantity"),
                               total(exact(_market_term())).alias("cum_sales"), total(exact(_profit_term())).alias("cum_profit"))


def rounded_running_totals(out: DataFrame, partition_by: list[str]) -> DataFrame:
    return out.select(
        *partition_by,
        "invoice_id",
        F.col("sale_day").alias("sale_date"),
        F.col("position").cast("long").alias("position"),
        F.col("cum_quantity").cast("long").alias("cum_quantity"),
        round_decimal_half_even("cum_sales", 2).alias("cum_sales"),
        round_decimal_half_even("cum_profit", 2).alias("cum_profit"),
    )


def _running(df: DataFrame, partition_by: list[str]) -> DataFrame:
    return rounded_running_totals(exact_running_totals(df, partition_by), partition_by)


def running_totals_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative quantity, sales and profit over all current invoices in date order
    (invalid dates last, ties by invoice id), computed bucket-parallel."""
    cur = with_sale_day(current_invoices(raw_sales(spark, data_dir), ["sale_date", *["unit_price", "quantity", "gross_margin_pct"]]))
    return _running(cur.select("invoice_id", "sale_day", "quantity", "unit_price", "gross_margin_pct"), [])


def running_totals_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative quantity, sales and profit within each branch in date order; invoices with
    an invalid date are left out. A branch holding a large share of rows is cut into day
    and invoice-prefix buckets like any other."""
    cur = _valid_current(spark, data_dir, ["branch", *["unit_price", "quantity", "gross_margin_pct"]])
    return _running(
        cur.select("branch", "invoice_id", "sale_day", "quantity", "unit_price", "gross_margin_pct"),
        ["branch"],
    )


# ---------------------------------------------------------------------------------------
# Calendar
# ---------------------------------------------------------------------------------------

def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct sale date text: validity, parsed date, ISO week, month name,
    calendar year and how many raw rows carry it. Fields are derived after the aggregation,
    once per distinct text."""
    texts = (raw_sales(spark, data_dir).where(F.col("sale_date").isNotNull())
             .groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows")))
    parsed = texts.withColumn("parsed", D.parse_sale_date("sale_date"))
    return parsed.select(
        "sale_date",
        D.is_valid_sale_date("sale_date").alias("valid"),
        "parsed",
        D.iso_week("parsed").cast("int").alias("iso_week"),
        D.month_name("parsed").alias("month_name"),
        D.calendar_year("parsed").cast("int").alias("year"),
        F.col("rows").cast("long").alias("rows"),
    )


# ---------------------------------------------------------------------------------------
# Dashboard aggregates
# ---------------------------------------------------------------------------------------

def monthly_branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly invoices, quantity, sales, cost, profit and average rating per branch."""
    cur = _valid_current(spark, data_dir, ["branch", "rating", *["unit_price", "quantity", "gross_margin_pct"]])
    price, qty, margin = F.col("unit_price"), F.col("quantity"), F.col("gross_margin_pct")
    agg = cur.groupBy(
        "branch",
        F.year("sale_day").cast("int").alias("year"),
        F.month("sale_day").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(qty.cast("long")).alias("quantity"),
        _money(price * qty).alias("market_total"),
        # Prices are cents and the tax factor is 1.05, so this term often ends in a half
        # cent; it is multiplied out in decimal so the half-even rounding sees exact ties.
        round_decimal_half_even(F.sum(price.cast("decimal(38,10)") * F.lit(1.05).cast("decimal(3,2)") * qty), 2
                                ).alias("customer_total"),
        _money((price - price * margin / F.lit(100)) * qty).alias("cogs"),
        _money(price * margin / F.lit(100) * qty).alias("profit"),
        # Exact average: with one-decimal ratings, means such as 7.575 are true ties that a
        # double average would round either way depending on summation order.
        round_decimal_half_even(F.avg(exact("rating")), 2).alias("avg_rating"),
    )
    return agg.select("branch", "year", "month", F.col("invoices").cast("long"), "quantity",
                      "market_total", "customer_total", "cogs", "profit", "avg_rating")


def weekly_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly invoices, quantity, sales and profit per product line, by ISO week-year and
    ISO week (12/30/2019 is week 1 of 2020)."""
    cur = _valid_current(spark, data_dir, ["product_line", *["unit_price", "quantity", "gross_margin_pct"]]).where(F.col("product_line").isNotNull())
    agg = cur.groupBy(
        D.iso_week_year("sale_day").cast("int").alias("iso_year"),
        D.iso_week("sale_day").cast("int").alias("iso_week"),
        "product_line",
    ).agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        _money(_market_term()).alias("market_total"),
        _money(_profit_term()).alias("profit"),
    )
    return agg


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and share of invoices by payment method per branch and month."""
    cur = _valid_current(spark, data_dir, ["branch", "payment"]).where(F.col("payment").isNotNull())
    counts = cur.groupBy(
        "branch",
        F.year("sale_day").cast("int").alias("year"),
        F.month("sale_day").cast("int").alias("month"),
        "payment",
    ).agg(F.count(F.lit(1)).cast("long").alias("invoices"))
    month = Window.partitionBy("branch", "year", "month")
    return counts.withColumn(
        "share", round_half_even(F.col("invoices") / F.sum("invoices").over(month), 4))


def branch_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rating count and approximate quartiles (values taken from the data, rank
    error far below 1%) of current invoices per branch."""
    cur = current_invoices(raw_sales(spark, data_dir), ["branch", "rating"])
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], 10000)
    agg = cur.groupBy("branch").agg(F.count("rating").cast("long").alias("ratings"), q.alias("q"))
    return agg.select("branch", "ratings", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))


def unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate quartiles of positive unit prices per product line."""
    cur = current_invoices(raw_sales(spark, data_dir), ["unit_price", "product_line"]).where(
        (F.col("unit_price") > 0) & F.col("product_line").isNotNull())
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], 10000)
    agg = cur.groupBy("product_line").agg(F.count(F.lit(1)).cast("long").alias("prices"), q.alias("q"))
    return agg.select("product_line", "prices", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))


def distinct_invoices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and a distinct-invoice estimate per branch and sale month.

    The estimate is a DataSketches HLL sketch (2^14 registers, 0.8% standard error) merged
    map-side, so memory per group is bounded; small groups are counted exactly by the
    sketch's list mode, where a dense HLL would already err by a collision."""
    raw = with_sale_day(raw_sales(spark, data_dir)).where(F.col("sale_day").isNotNull())
    return raw.groupBy(
        "branch",
        F.year("sale_day").cast("int").alias("year"),
        F.month("sale_day").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("invoice_id", 14)).cast("long").alias("distinct_invoices"),
    )


def normalized_city(col: str = "city") -> F.Column:
    """City trimmed of surrounding blanks, upper-cased, with the old spelling of the
    capital recoded to the current one."""
    c = F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(c == F.lit("NAYPYITAW"), F.lit("NAYPYIDAW")).otherwise(c)


TOP_LINES = 3  # product lines reported per city


def top_product_lines_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most profitable product lines of each city (ties by name)."""
    cur = current_invoices(raw_sales(spark, data_dir), ["city", "product_line", *["unit_price", "quantity", "gross_margin_pct"]]).withColumn(
        "city_n", normalized_city())
    cur = cur.where((F.col("city_n") != F.lit("")) & F.col("product_line").isNotNull())
    lines = (cur.groupBy(F.col("city_n").alias("city"), "product_line")
             .agg(F.sum(exact(_profit_term())).alias("profit_exact"))
             .where(F.col("profit_exact").isNotNull()))
    rank = Window.partitionBy("city").orderBy(F.col("profit_exact").desc(), F.col("product_line").asc())
    ranked = lines.withColumn("rank", F.row_number().over(rank).cast("int")).where(F.col("rank") <= TOP_LINES)
    return ranked.select("city", "rank", "product_line", round_decimal_half_even("profit_exact", 2).alias("profit"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: current invoices, how many arrived more than a week after the sale, the
    late share and the longest delay in days."""
    cur = _valid_current(spark, data_dir, ["branch", "sale_time"])
    instant = D.sale_instant("sale_day", "sale_time")
    delay_us = F.unix_micros("loaded_at") - F.unix_micros(instant)
    limit_us = LATE_AFTER_DAYS * 86_400 * 1_000_000
    agg = cur.withColumn("delay_us", delay_us).groupBy("branch").agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.sum(F.when(F.col("delay_us") > F.lit(limit_us), 1).otherwise(0)).cast("long").alias("late"),
        F.max("delay_us").alias("max_us"),
    )
    return agg.select(
        "branch", "invoices", "late",
        round_half_even(F.col("late") / F.col("invoices"), 4).alias("late_share"),
        round_decimal_half_even(F.col("max_us").cast("decimal(38,6)") / F.lit(86_400_000_000), 2).alias("max_delay_days"),
    )


def daily_totals_exact(current: DataFrame) -> DataFrame:
    """Per branch and valid sale day: invoices, quantity, and exact (decimal) sales and
    profit sums; a sum with no non-null term is null."""
    valid = with_sale_day(current).where(F.col("sale_day").isNotNull())
    return valid.groupBy("branch", F.col("sale_day").alias("sale_date")).agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum(exact(_market_term())).alias("market_total"),
        F.sum(exact(_profit_term())).alias("profit"),
    )


def daily_total_changes(changes: DataFrame) -> DataFrame:
    """What signed changes of the current invoices add to the daily totals.

    ``changes`` has a ``sign`` beside the invoice: 1 for one that comes in, -1 for one that goes. Beside
    each sum stands the number of its non-null terms, so that a later change can empty it again.
    """
    rows = with_sale_day(changes).where(F.col("sale_day").isNotNull())
    signed = lambda c: F.when(F.col("sign") > 0, c).otherwise(-c)
    terms = {"quantity": F.col("quantity").cast("long"), "market_total": exact(_market_term()), "profit": exact(_profit_term())}
    return rows.groupBy("branch", F.col("sale_day").alias("sale_date")).agg(
        F.sum("sign").alias("invoices"),
        *[F.coalesce(F.sum(signed(term)), F.lit(0)).alias(name) for name, term in terms.items()],
        *[F.coalesce(F.sum(F.when(term.isNotNull(), F.col("sign"))), F.lit(0)).alias(f"{name}_terms") for name, term in terms.items()])


def rounded_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.select("branch", "sale_date", "invoices", "quantity",
                         round_decimal_half_even("market_total", 2).alias("market_total"),
                         round_decimal_half_even("profit", 2).alias("profit"))


def daily_branch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch form of the streaming daily totals, over the whole table at once."""
    cur = current_invoices(raw_sales(spark, data_dir), ["branch", "sale_date", *["unit_price", "quantity", "gross_margin_pct"]])
    return rounded_daily_totals(daily_totals_exact(cur))


CLOSING_DAYS = 7  # a month's books close this many days after it ends


def month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per branch as known when the month closed and as known now: late lines
    and corrected invoices change them after the closing.

    Closings are monthly, so of each invoice only the last version before every closing
    counts. Those are picked first, which leaves few rows per invoice however often it was sent.
    """
    month = lambda day: F.year(day) * 12 + F.month(day)
    loaded_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    # Numbers of the first closing that a version is known at, and of the month it was sold in.
    lines = raw_sales(spark, data_dir).select(
        "invoice_id", "loaded_at", "branch", "sale_date", "unit_price", "quantity",
        month(F.date_sub(loaded_day, CLOSING_DAYS)).alias("closing"))
    versions = with_sale_day(latest_per_key(lines, ["invoice_id", "closing"], "loaded_at"))
    replaced = F.lead("closing").over(Window.partitionBy("invoice_id").orderBy("closing"))
    sold = month("sale_day")
    known = versions.select(
        "branch", F.year("sale_day").alias("year"), F.month("sale_day").alias("month"),
        (F.col("unit_price").cast("decimal(24,12)") * F.col("quantity")).alias("sales"), replaced.isNull().alias("current"),
        ((F.col("closing") <= sold) & (replaced.isNull() | (replaced > sold))).alias("closed"))
    count = lambda side: F.count_if(F.col(side)).alias(f"{side}_invoices")
    total = lambda side: F.coalesce(F.sum(F.when(F.col(side), F.col("sales"))), F.lit(0)).alias(f"{side}_sales")
    return (known.where(F.col("year").isNotNull() & (F.col("closed") | F.col("current"))).groupBy("branch", "year", "month")
            .agg(count("closed"), total("closed"), count("current"), total("current"))
            .select("branch", "year", "month", "closed_invoices", round_decimal_half_even("closed_sales").alias("closed_sales"),
                    "current_invoices", round_decimal_half_even("current_sales").alias("current_sales"),
                    round_decimal_half_even(F.col("current_sales") - F.col("closed_sales")).alias("sales_change")))


def customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, sales and profit by customer type and gender, per branch and month. Unknown
    types and genders form groups of their own, so the invoices of a month add up."""
    cur = _valid_current(spark, data_dir, ["branch", "customer_type", "gender", "unit_price", "quantity", "gross_margin_pct"])
    return cur.groupBy(
        "branch", F.year("sale_day").alias("year"), F.month("sale_day").alias("month"), "customer_type", "gender",
    ).agg(F.count(F.lit(1)).alias("invoices"), _money(_market_term()).alias("sales"), _money(_profit_term()).alias("profit"))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and sales per branch by hour of the day, for staffing. Times that are not
    exactly HH:mm count under a null hour."""
    cur = current_invoices(raw_sales(spark, data_dir), ["branch", "sale_time", "unit_price", "quantity"])
    valid = F.col("sale_time").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z")
    hour = F.when(valid, F.substring("sale_time", 1, 2).cast("int"))
    return cur.groupBy("branch", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("invoices"), _money(_market_term()).alias("sales"))


def sales_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Till lines from delivered CSV files with a header: declared types, without the source's
    own totals, and with the tax rate. Quoted fields may hold commas, quotes and line breaks."""
    lines = drop_columns(csv_scan(spark, path, MARKET_SALES, multiline=True), SOURCE_TOTALS)
    before = lines.columns.index("unit_price") + 1
    return with_constant(lines, "tax_percentage", 5).select(*lines.columns[:before], "tax_percentage", *lines.columns[before:])


# ---------------------------------------------------------------------------------------
# Delivery audits
# ---------------------------------------------------------------------------------------

def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ids carried by more than one raw row: copies, distinct versions, first and
    last load time and whether the quantity changed. Whole rows are first combined
    map-side, so a hot invoice id reaches the second aggregation as a handful of rows."""
    raw = raw_sales(spark, data_dir)
    versions = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("invoice_id").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.coalesce(F.max("quantity") != F.min("quantity"), F.lit(False))).alias("quantity_changed"),
    )
    return per_id.where(F.col("copies") > 1)


QUALITY_CHECKS = (
    [f"null_{c}" for c in RAW_COLUMNS]
    + ["bad_date", "bad_price", "bad_quantity", "bad_margin", "repeated_row", "superseded"]
)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows and share of all raw rows for each delivery check: nulls per column,
    malformed dates, non-positive prices and quantities, out-of-range margins, whole-row
    repeats and superseded versions."""
    raw = raw_sales(spark, data_dir)
    flags = {f"null_{c}": F.col(c).isNull() for c in RAW_COLUMNS}
    flags["bad_date"] = F.col("sale_date").isNotNull() & ~D.is_valid_sale_date("sale_date")
    flags["bad_price"] = F.col("unit_price") <= 0
    flags["bad_quantity"] = F.col("quantity") <= 0
    flags["bad_margin"] = (F.col("gross_margin_pct") < 0) | (F.col("gross_margin_pct") > 100)
    row_checks = raw.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in flags.items()],
    )

    # Whole-row repeats: rows beyond the first of each group of equal rows.
    repeats = (raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.sum(F.col("n") - 1).alias("repeated_row")))
    # Superseded: rows loaded before the last load of their invoice id.
    loads = raw.groupBy("invoice_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    superseded = (loads.groupBy("invoice_id")
                  .agg((F.sum("n") - F.max_by("n", "loaded_at")).alias("older"))
                  .agg(F.sum("older").alias("superseded")))

    long = row_checks.select(F.explode(F.array(
        F.struct(F.lit("__rows").alias("check"), F.col("__rows").cast("long").alias("failing")),
        *[F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("failing")) for name in flags],
    )).alias("c")).select("c.*")
    long = (long.unionByName(repeats.select(F.lit("repeated_row").alias("check"),
                                            F.col("repeated_row").cast("long").alias("failing")))
                .unionByName(superseded.select(F.lit("superseded").alias("check"),
                                               F.col("superseded").cast("long").alias("failing"))))
    # The long table has one row per check, so a window over all of it is a few dozen rows.
    total = F.max(F.when(F.col("check") == F.lit("__rows"), F.col("failing"))).over(Window.partitionBy())
    out = long.withColumn("__total", total).where(F.col("check") != F.lit("__rows"))
    failing = F.coalesce(F.col("failing"), F.lit(0)).cast("long")
    return out.select("check", failing.alias("failing"),
                      round_half_even(F.try_divide(failing, F.col("__total")), 6).alias("share"))


# ---------------------------------------------------------------------------------------
# Ingest and upsert
# ---------------------------------------------------------------------------------------

CLEAN_COLUMNS = ["invoice_id", "branch", "city", "customer_type", "gender", "product_line",
                 "unit_price", "quantity", "sale_date", "sale_time", "payment",
                 "gross_margin_pct", "rating", "loaded_at"]


def ingest_reason() -> F.Column:
    """The first failed check of a raw till line, or null when it is clean."""
    price, qty, margin = F.col("unit_price"), F.col("quantity"), F.col("gross_margin_pct")
    return (F.when(~D.is_valid_sale_date("sale_date"), F.lit("bad_date"))
            .when(price.isNull() | (price <= 0), F.lit("bad_price"))
            .when(qty.isNull() | (qty <= 0), F.lit("bad_quantity"))
            .when(margin.isNotNull() & ((margin < 0) | (margin > 100)), F.lit("bad_margin")))


def ingest_sales(raw: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Split raw till lines into clean typed rows and quarantined raw rows with a reason,
    write both tables and check that no row was lost or doubled."""
    tagged = raw.withColumn("reason", ingest_reason())
    clean = (tagged.where(F.col("reason").isNull())
             .withColumn("sale_date", D.parse_sale_date("sale_date"))
             .select(*CLEAN_COLUMNS))
    quarantine = tagged.where(F.col("reason").isNotNull())
    write_table(clean, clean_path)
    write_table(quarantine, quarantine_path)
    spark = raw.sparkSession
    clean_t = spark.read.parquet(clean_path)
    quarantine_t = spark.read.parquet(quarantine_path)
    read_rows, clean_rows, bad_rows = raw.count(), clean_t.count(), quarantine_t.count()
    if clean_rows + bad_rows != read_rows:
        raise RuntimeError(f"ingest lost rows: read {read_rows}, clean {clean_rows}, quarantined {bad_rows}")
    return clean_t, quarantine_t


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw till lines, write clean and quarantined tables, return the clean rows."""
    out = run_folder(spark, "sales_raw_ingest")
    clean, _ = ingest_sales(raw_sales(spark, data_dir), f"{out}/clean", f"{out}/quarantine")
    return clean


def latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw till lines into the persistent current-invoices table of this source and
    return the table. It keeps the version loaded last per invoice, so merging lines again,
    or in another order, changes nothing."""
    from featureworks.sources.upsert import LatestVersionTable

    table = LatestVersionTable(spark, job_folder(spark, "sales_current_invoices", data_dir),
                               key=["invoice_id"], version_col="loaded_at", schema=MARKET_SALES)
    table.merge(raw_sales(spark, data_dir))
    return table.read()


# ---------------------------------------------------------------------------------------
# The 25-column sales report
# ---------------------------------------------------------------------------------------

# Source totals the report recomputes instead of trusting, and the capital's old spelling.
SOURCE_TOTALS = ["tax_5pct", "total", "cogs", "gross_income"]
CAPITAL_SPELLING = {"Naypyitaw": "Naypyidaw"}

REPORT_COLUMNS = [
    ("city", "City"), ("customer_type", "Customer type"), ("gender", "Gender"),
    ("product_line", "Product line"), ("unit_price", "Unit price"), ("tax_pct", "Tax percentage"),
    ("price_incl_tax", "Price incl. Tax"), ("gross_margin_pct", "gross margin percentage"),
    ("unit_profit", "Unit profit"), ("quantity", "Quantity"), ("cum_quantity", "Cum. Quantity"),
    ("customer_total", "Customer total"), ("market_total", "Market total"), ("cum_sales", "Cum. sales"),
    ("tax_total", "Tax total"), ("cogs", "COGS"), ("profit", "Profit"), ("cum_profit", "Cum. profit"),
    ("sale_day", "Date"), ("week", "Week"), ("month", "Month"), ("year", "Year"),
    ("sale_time", "Time"), ("payment", "Payment"), ("rating", "Rating"),
]

# The till line's own columns that the report is made of.
REPORT_SOURCE = ["city", "customer_type", "gender", "product_line", "unit_price", "quantity", "gross_margin_pct",
                 "sale_date", "sale_time", "payment", "rating"]


def report_frame(current: DataFrame) -> DataFrame:
    """The 25-column report over current invoices: measures, running totals, calendar
    fields and the recoded capital spelling, in date order with invoice id as tie-break.
    Display names (with dots and spaces) are applied in the last projection only."""
    # Only what the report needs is put in order; measures are computed afterwards, so they are never shuffled.
    df = with_sale_day(current.select("invoice_id", *REPORT_SOURCE)).drop("sale_date")
    market_total = M.market_total("unit_price", "quantity")
    cogs = M.cost_of_goods("unit_price", M.unit_profit("unit_price", "gross_margin_pct"), "quantity")
    df = running_totals(
        df, order_date="sale_day", tiebreak="invoice_id",
        terms={"cum_quantity": F.col("quantity"), "cum_sales": market_total, "cum_profit": M.profit(market_total, cogs)},
        integer_terms=["cum_quantity"], in_order=True,
    )
    df = with_constant(df, "tax_pct", M.TAX_PCT)
    df = df.withColumn("price_incl_tax", M.price_incl_tax("unit_price", M.TAX_PCT))
    df = df.withColumn("customer_total", M.customer_total("price_incl_tax", "quantity"))
    df = df.withColumn("market_total", market_total)
    df = df.withColumn("unit_profit", M.unit_profit("unit_price", "gross_margin_pct"))
    df = df.withColumn("cogs", M.cost_of_goods("unit_price", "unit_profit", "quantity"))
    df = df.withColumn("profit", M.profit("market_total", "cogs"))
    df = df.withColumn("tax_total", M.tax_total("customer_total", M.TAX_PCT))
    df = replace_values(df, "city", CAPITAL_SPELLING)
    df = (df.withColumn("week", D.iso_week("sale_day"))
            .withColumn("month", D.month_name("sale_day"))
            .withColumn("year", D.calendar_year("sale_day")))
    rounded = {"unit_price", "price_incl_tax", "gross_margin_pct", "unit_profit", "customer_total",
               "market_total", "tax_total", "cogs", "profit", "rating"}
    exact_sums = {"cum_sales", "cum_profit"}
    cols = []
    for name, display in REPORT_COLUMNS:
        if name in rounded:
            c = round_half_even(name, 2)
        elif name in exact_sums:
            c = round_decimal_half_even(name, 2)
        else:
            c = F.col(name)
        cols.append(c.alias(display))
    return df.select(*cols)


def sales_report(spark: SparkSession, data_dir: str, run_date: _dt.date | None = None) -> DataFrame:
    """Build the report, write it as ``output_<Month>.csv`` and return it."""
    report = report_frame(current_invoices(raw_sales(spark, data_dir), REPORT_SOURCE))
    csv_sink_monthly(report, run_folder(spark, "sales_report"), run_date or _dt.date.today())
    return report


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the tables) used by the tests.
# ---------------------------------------------------------------------------------------

_CURRENT_SQL = """
cur AS (
  SELECT * FROM market_sales
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1
)"""

_VALID_SQL = ("(regexp_full_match(sale_date, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4}') "
              "AND try_strptime(sale_date, '%m/%d/%Y') IS NOT NULL)")

_DAY_SQL = f"CASE WHEN {_VALID_SQL} THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END"

LINE_MEASURES_SQL = f"""
WITH {_CURRENT_SQL},
m1 AS (SELECT invoice_id, unit_price, quantity, gross_margin_pct,
              unit_price * (1 + 5 / 100) AS price_incl_tax,
              unit_price * quantity AS market_total,
              unit_price * (gross_margin_pct / 100) AS unit_profit FROM cur),
m2 AS (SELECT *, price_incl_tax * quantity AS customer_total,
              (unit_price - unit_profit) * quantity AS cogs FROM m1),
m3 AS (SELECT *, market_total - cogs AS profit, customer_total * (1 + 5 / 100) AS tax_total FROM m2)
SELECT invoice_id,
       round_even(price_incl_tax * 100, 0) / 100 AS price_incl_tax,
       round_even(customer_total * 100, 0) / 100 AS customer_total,
       round_even(market_total * 100, 0) / 100 AS market_total,
       round_even(unit_profit * 100, 0) / 100 AS unit_profit,
       round_even(cogs * 100, 0) / 100 AS cogs,
       round_even(profit * 100, 0) / 100 AS profit,
       round_even(tax_total * 100, 0) / 100 AS tax_total
FROM m3
"""

RUNNING_TOTALS_SQL = f"""
WITH {_CURRENT_SQL},
d AS (SELECT invoice_id, {_DAY_SQL} AS sale_date, quantity,
             (unit_price * quantity)::DECIMAL(38,18) AS s,
             (unit_price * gross_margin_pct / 100 * quantity)::DECIMAL(38,18) AS p FROM cur),
w AS (SELECT *,
        row_number() OVER o AS position,
        sum(quantity) OVER o AS cq, sum(s) OVER o AS cs, sum(p) OVER o AS cp
      FROM d WINDOW o AS (ORDER BY sale_date ASC NULLS LAST, invoice_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT invoice_id, sale_date, position::BIGINT AS position,
       CASE WHEN quantity IS NOT NULL THEN cq END::BIGINT AS cum_quantity,
       CASE WHEN s IS NOT NULL THEN round_even(cs, 2) END::DOUBLE AS cum_sales,
       CASE WHEN p IS NOT NULL THEN round_even(cp, 2) END::DOUBLE AS cum_profit
FROM w
"""

RUNNING_TOTALS_BY_BRANCH_SQL = f"""
WITH {_CURRENT_SQL},
d AS (SELECT branch, invoice_id, {_DAY_SQL} AS sale_date, quantity,
             (unit_price * quantity)::DECIMAL(38,18) AS s,
             (unit_price * gross_margin_pct / 100 * quantity)::DECIMAL(38,18) AS p FROM cur),
v AS (SELECT * FROM d WHERE sale_date IS NOT NULL),
w AS (SELECT *,
        row_number() OVER o AS position,
        sum(quantity) OVER o AS cq, sum(s) OVER o AS cs, sum(p) OVER o AS cp
      FROM v WINDOW o AS (PARTITION BY branch ORDER BY sale_date, invoice_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT branch, invoice_id, sale_date, position::BIGINT AS position,
       CASE WHEN quantity IS NOT NULL THEN cq END::BIGINT AS cum_quantity,
       CASE WHEN s IS NOT NULL THEN round_even(cs, 2) END::DOUBLE AS cum_sales,
       CASE WHEN p IS NOT NULL THEN round_even(cp, 2) END::DOUBLE AS cum_profit
FROM w
"""

DATE_DIMENSION_SQL = f"""
WITH t AS (SELECT sale_date, count(*) AS rows FROM market_sales WHERE sale_date IS NOT NULL GROUP BY sale_date),
p AS (SELECT sale_date, rows, {_VALID_SQL} AS valid, {_DAY_SQL} AS parsed FROM t)
SELECT sale_date, valid, parsed,
       week(parsed)::INTEGER AS iso_week,
       monthname(parsed) AS month_name,
       year(parsed)::INTEGER AS year,
       rows::BIGINT AS rows
FROM p
"""

MONTHLY_BRANCH_SUMMARY_SQL = f"""
WITH {_CURRENT_SQL},
v AS (SELECT *, {_DAY_SQL} AS d FROM cur)
SELECT branch, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
       count(*)::BIGINT AS invoices,
       sum(quantity)::BIGINT AS quantity,
       round_even(sum((unit_price * quantity)::DECIMAL(38,18)), 2)::DOUBLE AS market_total,
       round_even(sum(unit_price::DECIMAL(38,10) * 1.05 * quantity), 2)::DOUBLE AS customer_total,
       round_even(sum(((unit_price - unit_price * gross_margin_pct / 100) * quantity)::DECIMAL(38,18)), 2)::DOUBLE AS cogs,
       round_even(sum((unit_price * gross_margin_pct / 100 * quantity)::DECIMAL(38,18)), 2)::DOUBLE AS profit,
       CASE WHEN count(rating) > 0 THEN (
         (sum((rating * 10000000000)::HUGEINT) * 100 // (count(rating) * 10000000000))
         + CASE WHEN 2 * (sum((rating * 10000000000)::HUGEINT) * 100 % (count(rating) * 10000000000)) > count(rating) * 10000000000 THEN 1
                WHEN 2 * (sum((rating * 10000000000)::HUGEINT) * 100 % (count(rating) * 10000000000)) = count(rating) * 10000000000
                     THEN (sum((rating * 10000000000)::HUGEINT) * 100 // (count(rating) * 10000000000)) % 2
                ELSE 0 END
       )::DOUBLE / 100 END AS avg_rating
FROM v WHERE d IS NOT NULL
GROUP BY ALL
"""

WEEKLY_PRODUCT_LINE_SQL = f"""
WITH {_CURRENT_SQL},
v AS (SELECT *, {_DAY_SQL} AS d FROM cur)
SELECT isoyear(d)::INTEGER AS iso_year, week(d)::INTEGER AS iso_week, product_line,
       count(*)::BIGINT AS invoices,
       sum(quantity)::BIGINT AS quantity,
       round_even(sum((unit_price * quantity)::DECIMAL(38,18)), 2)::DOUBLE AS market_total,
       round_even(sum((unit_price * gross_margin_pct / 100 * quantity)::DECIMAL(38,18)), 2)::DOUBLE AS profit
FROM v WHERE d IS NOT NULL AND product_line IS NOT NULL
GROUP BY ALL
"""

PAYMENT_MIX_SQL = f"""
WITH {_CURRENT_SQL},
v AS (SELECT *, {_DAY_SQL} AS d FROM cur),
c AS (SELECT branch, year(d)::INTEGER AS year, month(d)::INTEGER AS month, payment, count(*)::BIGINT AS invoices
      FROM v WHERE d IS NOT NULL AND payment IS NOT NULL GROUP BY ALL)
SELECT *, round_even(invoices / sum(invoices) OVER (PARTITION BY branch, year, month) * 10000, 0) / 10000 AS share
FROM c
"""

INVOICE_CONFLICTS_SQL = """
WITH v AS (SELECT invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity,
                  tax_5pct, total, sale_date, sale_time, payment, cogs, gross_margin_pct, gross_income,
                  rating, loaded_at, count(*) AS n
           FROM market_sales GROUP BY ALL)
SELECT invoice_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       coalesce(max(quantity) <> min(quantity), false) AS quantity_changed
FROM v GROUP BY invoice_id HAVING sum(n) > 1
"""

LATE_ARRIVALS_SQL = f"""
WITH {_CURRENT_SQL},
v AS (SELECT *, {_DAY_SQL} AS d FROM cur),
t AS (SELECT branch, loaded_at,
             d + CASE WHEN regexp_full_match(sale_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
                      THEN to_minutes(substr(sale_time, 1, 2)::INT * 60 + substr(sale_time, 4, 2)::INT)
                      ELSE INTERVAL 0 MINUTE END AS instant
      FROM v WHERE d IS NOT NULL),
x AS (SELECT branch, epoch_us(loaded_at) - epoch_us(instant::TIMESTAMPTZ) AS us FROM t)
SELECT branch, count(*)::BIGINT AS invoices,
       count(*) FILTER (WHERE us > 7::BIGINT * 86400 * 1000000)::BIGINT AS late,
       round_even(count(*) FILTER (WHERE us > 7::BIGINT * 86400 * 1000000) / count(*) * 10000, 0) / 10000 AS late_share,
       round_even(max(us)::DECIMAL(38,6) / 86400000000, 2)::DOUBLE AS max_delay_days
FROM x GROUP BY branch
"""

TOP_PRODUCT_LINES_PER_CITY_SQL = f"""
WITH {_CURRENT_SQL},
c AS (SELECT upper(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS c0, product_line,
             (unit_price * gross_margin_pct / 100 * quantity)::DECIMAL(38,18) AS p FROM cur),
n AS (SELECT CASE WHEN c0 = 'NAYPYITAW' THEN 'NAYPYIDAW' ELSE c0 END AS city, product_line, p FROM c
      WHERE c0 IS NOT NULL AND c0 <> '' AND product_line IS NOT NULL),
s AS (SELECT city, product_line, sum(p) AS profit FROM n GROUP BY ALL HAVING sum(p) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY profit DESC, product_line) AS rank FROM s)
SELECT city, rank::INTEGER AS rank, product_line, round_even(profit, 2)::DOUBLE AS profit FROM r WHERE rank <= 3
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH base AS (SELECT count(*) AS rows,
  {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in RAW_COLUMNS)},
  count(*) FILTER (WHERE sale_date IS NOT NULL AND NOT {_VALID_SQL}) AS bad_date,
  count(*) FILTER (WHERE unit_price <= 0) AS bad_price,
  count(*) FILTER (WHERE quantity <= 0) AS bad_quantity,
  count(*) FILTER (WHERE gross_margin_pct < 0 OR gross_margin_pct > 100) AS bad_margin
  FROM market_sales),
rep AS (SELECT sum(n - 1) AS repeated_row FROM (SELECT count(*) AS n FROM market_sales GROUP BY ALL_COLUMNS_PLACEHOLDER)),
sup AS (SELECT count(*) AS superseded FROM market_sales m
        JOIN (SELECT invoice_id, max(loaded_at) AS mx FROM market_sales GROUP BY invoice_id) g
        USING (invoice_id) WHERE m.loaded_at < g.mx),
wide AS (SELECT * FROM base, rep, sup),
long AS (UNPIVOT wide ON {", ".join(QUALITY_CHECKS)} INTO NAME "check" VALUE failing)
SELECT "check", failing::BIGINT AS failing, round_even(failing / rows * 1000000, 0) / 1000000 AS share FROM long
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(RAW_COLUMNS))

RAW_INGEST_SQL = f"""
SELECT invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity,
       try_strptime(sale_date, '%m/%d/%Y')::DATE AS sale_date, sale_time, payment,
       gross_margin_pct, rating, loaded_at
FROM market_sales
WHERE {_VALID_SQL} AND unit_price > 0 AND quantity > 0
  AND (gross_margin_pct IS NULL OR gross_margin_pct BETWEEN 0 AND 100)
"""

LATEST_UPSERT_SQL = f"""
WITH {_CURRENT_SQL}
SELECT * FROM cur
"""

DAILY_TOTALS_SQL = f"""
WITH {_CURRENT_SQL},
v AS (SELECT *, {_DAY_SQL} AS d FROM cur)
SELECT branch, d AS sale_date, count(*)::BIGINT AS invoices, sum(quantity)::BIGINT AS quantity,
       round_even(sum((unit_price * quantity)::DECIMAL(38,18)), 2)::DOUBLE AS market_total,
       round_even(sum((unit_price * gross_margin_pct / 100 * quantity)::DECIMAL(38,18)), 2)::DOUBLE AS profit
FROM v WHERE d IS NOT NULL GROUP BY ALL
"""

MONTH_RESTATEMENT_SQL = f"""
WITH v AS (SELECT DISTINCT invoice_id, loaded_at, branch, {_DAY_SQL} AS d,
                  unit_price::VARCHAR::DECIMAL(20,8) * quantity::DECIMAL(10,0) AS sales FROM market_sales),
n AS (SELECT *, lead(loaded_at) OVER (PARTITION BY invoice_id ORDER BY loaded_at) AS replaced_at,
             (date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMPTZ AS closes FROM v),
k AS (SELECT *, replaced_at IS NULL AS is_current,
             loaded_at < closes AND (replaced_at IS NULL OR replaced_at >= closes) AS is_closed FROM n WHERE d IS NOT NULL),
s AS (SELECT branch, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
             count(*) FILTER (WHERE is_closed) AS closed_invoices, coalesce(sum(sales) FILTER (WHERE is_closed), 0) AS closed_sales,
             count(*) FILTER (WHERE is_current) AS current_invoices, coalesce(sum(sales) FILTER (WHERE is_current), 0) AS current_sales
      FROM k WHERE is_current OR is_closed GROUP BY ALL)
SELECT branch, year, month, closed_invoices, round_even(closed_sales, 2)::DOUBLE AS closed_sales, current_invoices,
       round_even(current_sales, 2)::DOUBLE AS current_sales, round_even(current_sales - closed_sales, 2)::DOUBLE AS sales_change
FROM s
"""

HOURLY_PROFILE_SQL = f"""
WITH {_CURRENT_SQL.strip()}
SELECT branch, CASE WHEN regexp_full_match(sale_time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN left(sale_time, 2)::INT END AS hour,
       count(*) AS invoices, round_even(sum((unit_price * quantity)::DECIMAL(38,18)), 2)::DOUBLE AS sales
FROM cur GROUP BY ALL
"""
