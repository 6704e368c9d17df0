"""Digit images described by learned local patterns, and what these say about their labels."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import image_patterns as IP
from featureworks.operators.images import CLASSES
from featureworks.plans.digits import IMAGE_COLUMNS, clean_images, clean_labelled, holdout
from featureworks.session import run_folder, stored

PATTERNS = 32
PATCHES_PER_IMAGE = 8
PATCH_SEED = 7


def patterns_of(images: DataFrame) -> np.ndarray:
    """Patterns learned from some patches of every image."""
    return IP.learn_patterns(stored(IP.sampled_patches(images, PATCHES_PER_IMAGE, PATCH_SEED)), PATTERNS)


def learned_features(spark: SparkSession, data_dir: str, patterns_path: str | None = None) -> DataFrame:
    """Features of every clean image, from the patterns saved at ``patterns_path``.

    Without a path, patterns are first learned from the training side and saved.
    """
    labelled = holdout(spark, data_dir, ("image_id", "pixels"))
    if patterns_path is None:
        patterns_path = os.path.join(run_folder(spark, "digit_learned_features"), "patterns")
        IP.save_patterns(spark, patterns_of(labelled.where("side = 'train'")), patterns_path)
    columns = ["image_id", "side", "pixels"]
    test = clean_images(spark, data_dir).where("side = 'test'").select(*columns)
    return IP.described(labelled.select(*columns).unionByName(test), IP.load_patterns(spark, patterns_path))


def digit_chances(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``chances``, the probability of each digit by a model of the patterns and labels of ``train``.

    Where ``train`` holds one digit only, that one is certain; where it is empty, all are equally likely.
    """
    labels = [r.label for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        share = [float(d in labels) if labels else 1 / CLASSES for d in range(CLASSES)]
        return rows.drop("pixels").withColumn("chances", F.array(*map(F.lit, share)))
    patterns = patterns_of(train)
    vectors = lambda images: IP.described(images, patterns).withColumn("features", array_to_vector("features"))
    # Features are short numbers of one scale, so they are used as they are.
    model = LogisticRegression(regParam=1e-4, maxIter=100, standardization=False, family="multinomial").fit(
        stored(vectors(train.select("label", "pixels"))))
    found = vector_to_array(F.col("probability"))
    # Sums over tasks differ in their last digits from run to run.
    chances = F.array(*[F.round(F.coalesce(F.get(found, F.lit(d)), F.lit(0.0)), 6) for d in range(CLASSES)])
    return model.transform(vectors(rows)).withColumn("chances", chances).drop("features", "rawPrediction", "probability", "prediction")


def likeliest(chances: Column) -> Column:
    """The digit with the greatest chance, the lowest of tied ones."""
    return (F.array_position(chances, F.array_max(chances)) - 1).cast("int")


def label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a model that never saw an image or its copies takes each labelled digit for.

    Images are dealt to two halves by their pixels. Each half is judged by a model of the other.
    """
    return reviewed(clean_labelled(spark, data_dir).select(*IMAGE_COLUMNS))


def reviewed(images: DataFrame) -> DataFrame:
    halves = stored(images.withColumn("half", F.pmod(F.xxhash64("pixels"), F.lit(2))))
    judged = [digit_chances(halves.where(F.col("half") != half), halves.where(F.col("half") == half)) for half in (0, 1)]
    rows = judged[0].unionByName(judged[1]).withColumn("suggested", likeliest(F.col("chances")))
    return rows.select("image_id", "label", "suggested", F.get("chances", "label").alias("p_label"),
                       F.get("chances", "suggested").alias("p_suggested"), (F.col("suggested") != F.col("label")).alias("disagrees"))
