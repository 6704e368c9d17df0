"""How much a fitted classifier relies on each feature.

One feature's values are dealt out anew among the rows, and the model ranks the rows again. The more its ROC
area falls, the more it relies on that feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.metrics import roc_auc
from featureworks.operators.sampling import buckets_for, ranked_in_hash_order
from featureworks.session import stored


def shuffled_importance(model: Model, rows: DataFrame, key: str, names: Sequence[str], seed: int, shuffles: int = 5) -> DataFrame:
    """ROC area of ``model`` on ``rows``, and its mean after shuffling each feature ``shuffles`` times.

    ``rows`` hold a unique ``key``, an array of ``features`` in the order of ``names``, and a ``label``. All
    shuffles are done at once: each is one exact order of the rows, from which values go to the rows in their
    first order. Without both labels, the areas are null.
    """
    spark = rows.sparkSession
    rows = stored(rows.select(key, "features", "label"))
    buckets = buckets_for(rows.count())
    takers = ranked_in_hash_order(rows, seed, key, buckets).select("rank", "features", "label")
    orders = F.explode(F.sequence(F.lit(1), F.lit(shuffles))).alias("shuffle")
    values = rows.select(key, orders, "features").select(key, "shuffle", F.posexplode("features").alias("place", "value"))
    by = ["place", "shuffle"]
    givers = ranked_in_hash_order(values, seed, key, buckets, partition_by=by, extra_keys=by).select(*by, "rank", "value")
    dealt = F.transform("features", lambda v, i: F.when(i == F.col("place"), F.col("value")).otherwise(v))
    # Both sides grow with the table, so neither is copied to all tasks, however small it looks before the explodes.
    shuffled = givers.join(takers.hint("merge"), "rank").select(*by, "label", dealt.alias("features"))
    as_given = rows.select(F.lit(-1).alias("place"), F.lit(0).alias("shuffle"), "label", "features")

    score: Column = vector_to_array("probability")[1]
    scored = model.transform(as_given.unionByName(shuffled).withColumn("features", array_to_vector("features")))
    areas = stored(roc_auc(scored.select(*by, "label", score.alias("score")), by, digits=None))
    before = areas.where("place = -1").agg(F.first("roc_auc").alias("roc_auc"))  # one row
    after = areas.groupBy("place").agg(F.avg("roc_auc").alias("shuffled_roc_auc"))
    features = spark.createDataFrame(list(enumerate(names)), "place int, feature string")
    return (features.join(after, "place", "left").crossJoin(F.broadcast(before))
            .select("feature", "roc_auc", "shuffled_roc_auc", (F.col("roc_auc") - F.col("shuffled_roc_auc")).alias("importance")))
