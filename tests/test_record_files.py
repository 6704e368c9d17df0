"""Training files: what trainers read, compared with the batch layout and the encodings."""

from pyspark.sql import functions as F

from featureworks.operators.record_files import read_record_files, write_record_files
from featureworks.plans import posts
from tests.oracle import rows_of


def test_files_hold_the_batches_in_order(spark, tiny):
    got = posts.training_files(spark, tiny)
    assert [f.dataType.simpleString() for f in got.schema] == [
        "string", "int", "string", "bigint", "int", "int", "int", "bigint", "int", "array<int>", "array<int>", "array<int>"]
    got = got.toPandas()
    layout = ["side", "epoch", "step", "slot", "id"]
    assert rows_of(got[layout]) == rows_of(posts.post_training_batches(spark, tiny).select(*layout).toPandas())
    assert ((got.step - 1) % 4 + 1 == got.shard).all()
    assert (got.groupby("file")[["side", "shard"]].nunique() == 1).all(None)
    for _, shard in got.sort_values(["file", "position"]).groupby(["side", "shard"], sort=False):
        assert list(shard[["epoch", "step", "slot"]].itertuples(index=False)) == sorted(shard[["epoch", "step", "slot"]].itertuples(index=False))
    assert all(sorted(f.position) == list(range(1, len(f) + 1)) for _, f in got.groupby("file"))

    inputs = ["id", "input_ids", "attention_mask", "token_type_ids"]
    encoded = posts.post_wordpiece_encoding(spark, tiny).where("side = 'train'").select(*inputs).toPandas()
    drawn = got.drop_duplicates("id")
    assert rows_of(drawn[inputs]) == rows_of(encoded[encoded.id.isin(drawn.id)])
    targets = {r.id: r.target for r in spark.read.parquet(f"{tiny}/post_train.parquet").select("id", "target").collect()}
    assert (got.target == got.id.map(targets)).all()


def test_many_files_sort_like_their_records(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") % 7).alias("shard"), F.xxhash64("id").alias("at"))
    write_record_files(rows, str(tmp_path / "out"), ["shard"], ["at"], 5000, rows_per_file=400)
    got = read_record_files(spark, str(tmp_path / "out"), ["shard", "at"]).orderBy("file", "position").collect()
    assert len(got) == 5000 and len({r.file for r in got}) >= 13
    for shard in range(7):
        own = [r["at"] for r in got if r.shard == shard]
        assert own == sorted(own)
