"""Images described by learned local patterns, as the first layer of a convolutional network does.

An image is first moved so that its centre of mass lies in the middle. Small square patches are brought to
one brightness and contrast. k-means on the patches gives the patterns. An image's features tell how much
of each pattern its regions hold.

Patches and patterns are whole numbers, and sums of them are exact. So results don't depend on the order or
the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.images import HEIGHT, WIDTH
from featureworks.operators.sampling import hash_unit

SIDE = 7  # pixels along a patch
CONTRAST = 32  # standard deviation of a patch after scaling
FLAT = 10.0  # patches with a smaller standard deviation show nothing
REGIONS = 4  # regions along each axis
IMAGES_PER_STEP = 64  # images handled at once in a task, to bound its memory


def flat(column: pa.Array) -> np.ndarray:
    """All values of a list column, one after the other."""
    return column.flatten().to_numpy(zero_copy_only=False)


def pixel_matrix(column: pa.Array) -> np.ndarray:
    """A list column of pixels as one ``images x HEIGHT x WIDTH`` array."""
    return flat(column).reshape(-1, HEIGHT, WIDTH)


def centred(images: np.ndarray) -> np.ndarray:
    """Images moved by whole pixels, with zeros filled in, so that their mass centres on the middle."""
    images = images.astype(np.int64)
    mass = np.maximum(images.sum(axis=(1, 2)), 1)
    out = np.zeros_like(images)
    down = HEIGHT // 2 - (images.sum(axis=2) @ np.arange(HEIGHT)) // mass
    right = WIDTH // 2 - (images.sum(axis=1) @ np.arange(WIDTH)) // mass
    for image, moved, y, x in zip(images, out, down, right):
        moved[max(y, 0):HEIGHT + min(y, 0), max(x, 0):WIDTH + min(x, 0)] = \
            image[max(-y, 0):HEIGHT + min(-y, 0), max(-x, 0):WIDTH + min(-x, 0)]
    return out


def windows(images: np.ndarray) -> np.ndarray:
    """A view of all squares of ``images``, ``images x rows x columns x SIDE x SIDE``."""
    return np.lib.stride_tricks.sliding_window_view(images.astype(np.float64), (SIDE, SIDE), axis=(1, 2))


def over_squares(pick: np.ufunc, images: np.ndarray) -> np.ndarray:
    """The greatest or least pixel of every square: along the rows first, then along the columns."""
    rows = pick.reduce([images[:, i:HEIGHT - SIDE + 1 + i] for i in range(SIDE)])
    return pick.reduce([rows[:, :, i:WIDTH - SIDE + 1 + i] for i in range(SIDE)])


def evened(squares: np.ndarray) -> np.ndarray:
    """Squares as patches of one brightness and contrast, ``squares x SIDE**2``; flat ones are all zero."""
    p = squares.reshape(-1, SIDE * SIDE)
    p = p - (p @ np.ones((SIDE * SIDE, 1))) / SIDE**2  # pixels are whole, so the sum is exact
    spread = np.sqrt((p * p).mean(axis=1, keepdims=True))
    p *= CONTRAST / np.maximum(spread, FLAT)
    p[spread[:, 0] < FLAT] = 0
    return np.rint(p, out=p)


def distances(p: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Squared distance of each patch to each pattern."""
    return np.einsum("ij,ij->i", p, p)[:, None] - 2 * (p @ patterns.T) + (patterns * patterns).sum(axis=1)


def describe(images: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """One row of features of length one for each image; images without any contrast get zeros."""
    images = centred(images)
    squares = windows(images)
    inked = over_squares(np.maximum, images) > over_squares(np.minimum, images)  # the others are flat
    p = evened(squares[inked])
    far = np.sqrt(distances(p, patterns))
    near = np.zeros((*inked.shape, len(patterns)))
    near[inked] = np.maximum(far.mean(axis=1, keepdims=True) - far, 0) * p.any(axis=1, keepdims=True)
    rows, columns = (np.linspace(0, n, REGIONS + 1).astype(int)[:-1] for n in near.shape[1:3])
    pooled = np.add.reduceat(np.add.reduceat(near, rows, axis=1), columns, axis=2).reshape(len(images), -1)
    pooled = np.sqrt(pooled)
    return (pooled / np.maximum(np.sqrt((pooled * pooled).sum(axis=1, keepdims=True)), 1e-12)).astype(np.float32)


def chosen_patches(images: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The patches at the places ``at`` of each image, from 0 (first square) to 1 (after the last). No others are computed."""
    squares = windows(centred(images))
    down, across = squares.shape[1:3]
    row, column = np.divmod((at * (down * across)).astype(int), across)
    return evened(squares[np.arange(len(squares))[:, None], row, column])


def sampled_patches(images: DataFrame, each: int, seed: int) -> DataFrame:
    """``each`` seeded patches of every image (``image_id``, ``pixels``), without flat ones."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            chosen = chosen_patches(pixel_matrix(batch.column("pixels")), flat(batch.column("at")).reshape(-1, each))
            yield pa.RecordBatch.from_arrays([lists(chosen[chosen.any(axis=1)].astype(np.int32))], ["patch"])

    at = F.array(*[hash_unit(seed, F.lit(i), "image_id") for i in range(each)])
    return images.select("pixels", at.alias("at")).mapInArrow(cut, "patch array<int>")


def lists(rows: np.ndarray) -> pa.Array:
    """A 2-d array as a list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, IMAGES_PER_STEP):
            yield batch.slice(start, IMAGES_PER_STEP)


def learn_patterns(patch_table: DataFrame, patterns: int, passes: int = 10) -> np.ndarray:
    """``patterns`` rows of whole numbers: k-means centres of the patches, which are read once a pass.

    With fewer different patches, each is a pattern. Without any, one flat pattern is returned.
    """
    first = patch_table.distinct().orderBy(F.xxhash64("patch"), "patch").limit(patterns).collect()
    centres = np.array([r.patch for r in first] or [[0] * SIDE * SIDE], dtype=np.float64)
    for _ in range(passes):
        sums = patch_table.mapInArrow(nearest_sums(centres), "pattern int, place int, total long")
        got = np.zeros((len(centres), SIDE * SIDE + 1))
        for r in sums.groupBy("pattern", "place").agg(F.sum("total").alias("total")).collect():
            got[r.pattern, r.place] = r.total
        used = got[:, -1] > 0
        moved = centres.copy()
        moved[used] = np.rint(got[used, :-1] / got[used, -1:])
        if (moved == centres).all():
            break
        centres = moved
    return centres


def nearest_sums(centres: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of the patches nearest to each centre, one set for a task; the last place holds their number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), SIDE * SIDE + 1), dtype=np.int64)
        for batch in batches:
            p = flat(batch.column("patch")).reshape(-1, SIDE * SIDE).astype(np.float64)
            member = np.eye(len(centres))[distances(p, centres).argmin(axis=1)]
            total += np.rint(member.T @ np.column_stack([p, np.ones(len(p))])).astype(np.int64)
        pattern, place = np.indices(total.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (pattern, place, total)], ["pattern", "place", "total"])

    return add


def described(images: DataFrame, patterns: np.ndarray) -> DataFrame:
    """``images`` with ``features`` in place of ``pixels``, all of which must be whole images."""
    kept = [c for c in images.columns if c != "pixels"]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rows = describe(pixel_matrix(batch.column("pixels")), patterns)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [lists(rows)], kept + ["features"])

    return images.mapInArrow(features, images.select(*kept).withColumn("features", F.lit(None).cast("array<float>")).schema)


def save_patterns(spark: SparkSession, patterns: np.ndarray, path: str) -> None:
    rows = [(i, [int(v) for v in values]) for i, values in enumerate(patterns)]
    spark.createDataFrame(rows, "pattern int, pixels array<int>").write.parquet(path)


def load_patterns(spark: SparkSession, path: str) -> np.ndarray:
    return np.array([r["pixels"] for r in spark.read.parquet(path).orderBy("pattern").collect()], dtype=np.float64)
