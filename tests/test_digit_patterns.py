"""Learned image patterns: exact k-means, features that tolerate moved digits, and suspicious labels."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.operators import image_patterns as IP
from featureworks.plans import digit_patterns


def moved(images, down, right):
    out = np.roll(images, (down, right), axis=(1, 2))
    out[:, :max(down, 0)] = out[:, 28 + min(down, 0):] = 0
    out[:, :, :max(right, 0)] = out[:, :, 28 + min(right, 0):] = 0
    return out


def test_patterns_equal_plain_k_means(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers(-60, 60, (200, 49)) + np.repeat(rng.integers(-200, 200, (4, 49)), 50, axis=0)
    table = spark.createDataFrame([(r.tolist(),) for r in rows], "patch array<int>")
    start = table.orderBy(F.xxhash64("patch")).limit(4).collect()
    centres = np.array([r.patch for r in start], dtype=float)
    for _ in range(10):
        nearest = [min(range(4), key=lambda k: ((row - centres[k]) ** 2).sum()) for row in rows]
        centres = np.array([np.rint(rows[[n == k for n in nearest]].mean(axis=0)) if k in nearest else centres[k] for k in range(4)])
    assert (IP.learn_patterns(table.repartition(5), 4) == centres).all()
    assert (IP.learn_patterns(table.limit(0), 4) == np.zeros((1, 49))).all()


def test_few_images(spark):
    schema = "image_id long, label int, pixels array<int>"
    blank = spark.createDataFrame([(1, 3, [0] * 784), (2, 4, [0] * 784)], schema)
    # Copies are judged without each other, so nothing is known about them.
    assert {(r.image_id, r.suggested, r.p_label) for r in digit_patterns.reviewed(blank).collect()} == {(1, 0, 0.1), (2, 0, 0.1)}
    assert digit_patterns.reviewed(blank.limit(0)).count() == 0


def test_only_chosen_patches_are_computed():
    rng = np.random.default_rng(4)
    images = rng.integers(0, 256, (64, 28, 28)) * (rng.random((64, 28, 28)) < 0.1)  # made up; some squares are flat
    images[:, :, :12] = 0
    at = rng.random((64, 8))
    tracemalloc.start()
    got = IP.chosen_patches(images, at)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 * 22 * 22 * 49 * 8 / 2  # half of what all patches take
    want = []
    for image, places in zip(IP.centred(images), at):
        for place in (places * 22 * 22).astype(int):
            square = image[place // 22:place // 22 + 7, place % 22:place % 22 + 7].astype(float)
            want.append(np.rint((square - square.mean()) * 32 / square.std()).ravel() if square.std() >= 10 else np.zeros(49))
    assert (got == np.array(want)).all() and not got.any(axis=1).all()
