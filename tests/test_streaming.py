import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featureworks.plans import models, posts, sales
from featureworks.sources.schemas import MARKET_SALES
from featureworks.streaming.posts import post_stream_features, run_post_features
from featureworks.streaming.scores import model_scores_stream_accuracy, run_stream_accuracy
from tests.oracle import rows_of


def _split_files(src: str, table: str, dest: str, parts: int, order: str | None = None, start: int = 0,
                 repeat_first: bool = False) -> None:
    os.makedirs(os.path.join(dest, f"{table}.parquet"), exist_ok=True)
    t = pq.read_table(src)
    if order:
        t = t.sort_by(order)
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(dest, f"{table}.parquet", f"part-{start + i:03d}.parquet"))
    if repeat_first:
        pq.write_table(t.slice(0, bounds[1]), os.path.join(dest, f"{table}.parquet", f"part-{start + parts:03d}.parquet"))


def _lexicons(src_dir, dest):
    for t in ("stop_words", "verb_lexicon", "wordpiece_vocab"):
        pq.write_table(pq.read_table(f"{src_dir}/{t}.parquet"), os.path.join(dest, f"{t}.parquet"))


def made_lines(spark, rows):
    """Till lines made up for a test: (invoice id, sale date, quantity, load day)."""
    given = spark.createDataFrame(rows, "invoice_id string, sale_date string, quantity int, day int")
    given = given.select("*", F.lit("BR-001").alias("branch"), F.lit(2.5).alias("unit_price"), F.lit(10.0).alias("gross_margin_pct"),
                         F.timestamp_seconds(F.col("day") * 86400).alias("loaded_at"))
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in MARKET_SALES.fields])


def test_daily_totals_batch_matches_sql(spark, sf001):
    from tests.oracle import assert_same
    assert_same(sales.daily_branch_totals(spark, sf001), sf001, sales.DAILY_TOTALS_SQL)


def test_stream_accuracy_equals_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-scores-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split_files(f"{odd}/model_scores.parquet", "model_scores", src, 2, repeat_first=True)
    ckpt, root = os.path.join(work, "ckpt"), os.path.join(work, "out")
    got = run_stream_accuracy(spark, src, root, ckpt)
    _split_files(f"{odd}/model_scores.parquet", "model_scores", src, 1, start=10)
    got = run_stream_accuracy(spark, src, root, ckpt)
    want = models.model_accuracy(spark, odd)
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_post_feature_stream_equals_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-posts-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _lexicons(odd, src)
    _split_files(f"{odd}/post_train.parquet", "post_train", src, 2, repeat_first=True)
    _split_files(f"{odd}/post_test.parquet", "post_test", src, 2)
    table, ckpt = os.path.join(work, "features"), os.path.join(work, "ckpt")
    run_post_features(spark, src, src, table, ckpt)
    _split_files(f"{odd}/post_train.parquet", "post_train", src, 1, start=20)
    got = run_post_features(spark, src, src, table, ckpt)
    want = posts.post_text_features(spark, odd)
    assert got.count() == want.count()
    assert rows_of(got.select(*want.columns).toPandas()) == rows_of(want.toPandas())


@pytest.mark.parametrize("job, batch", [
     (model_scores_stream_accuracy, models.model_accuracy),
    (post_stream_features, posts.post_text_features)])
def test_jobs_resume_on_single_files_and_on_folders(spark, tiny, tmp_path, job, batch):
    want = batch(spark, tiny)
    for table in ("market_sales", "model_scores", "post_train", "post_test"):
        _split_files(f"{tiny}/{table}.parquet", table, str(tmp_path), 2)
    _lexicons(tiny, str(tmp_path))
    for source in (tiny, str(tmp_path)):
        for _ in range(2):  # the second run resumes and counts nothing twice
            assert rows_of(job(spark, source).select(*want.columns).toPandas()) == rows_of(want.toPandas())
