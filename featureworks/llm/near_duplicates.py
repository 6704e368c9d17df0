"""Near-duplicate documents, found with bands of MinHash values.

A document is the set of its word shingles. Every tree is a band of a few MinHash values of its
own; sets that agree in all of them form a region. In a region, sets are sorted by one byte of each
of their MinHash values and compared with their neighbours. Those that agree with another one in as many
values as a link makes likely are candidates, in the first tree that brings the two together. Links are
confirmed on the full sets and joined to components.

Equal sets are handled once. Crowded regions are first examined in random parts, a different
division in each tree, which joins most of a large group of copies. What still stands apart in
a region is then compared with all of the region, in blocks of bounded size. Links inside a
component that is already known are not looked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.graph import components
from featureworks.llm.storage import broadcast_if_small, table, written
from featureworks.llm.words import mix, shingle_hashes, word_hashes

#: With 21 trees of depth 3, sets with a similarity of 0.8 miss each other in every tree with
#: a chance of 3 in 10 million.
TREES, DEPTH = 21, 3
#: Trees of the first pass, which examines crowded regions in parts.
FIRST_TREES = 5
#: Most sets that one task compares with each other.
BLOCK = 1000
#: Shingles that a task holds as columns of a matrix at a time.
COLUMNS = 4096

_SEEDS = np.random.default_rng(7).integers(1, 2**63, (TREES * DEPTH, 2), dtype=np.uint64) | np.uint64(1)


def _regions(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The region of each non-empty set in each tree, a hash of ``DEPTH`` MinHash values, and a sketch.

    The sketch has one byte of each region and one of every MinHash value.
    """
    shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out, sketch = np.zeros((TREES, len(sets)), np.uint64), np.empty((TREES + TREES * DEPTH, len(sets)), np.uint8)
    for i, (factor, shift) in enumerate(_SEEDS):
        least = mix(np.minimum.reduceat(shingles * factor + shift, starts))
        sketch[TREES + i] = least & np.uint64(0xFF)
        out[i // DEPTH] = mix(out[i // DEPTH] + least)
    sketch[:TREES] = out & np.uint64(0xFF)
    return out.T, sketch.T


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_id``, ``regions`` and ``sketch`` of each row.

    The key is a 128-bit hash of the text. The last three are null without shingles.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words, bounds in word_hashes(batch.column("text")):
                sets = shingle_hashes(words, bounds, width)
                full = [s for s in sets if len(s)]
                regions, sketches = _regions(full) if full else (np.empty((0, TREES), np.uint64), [])
                regions, sketches = iter(regions.view(np.int64).tolist()), iter(sketches)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(sets)), batch.column("text_key").slice(at, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(regions) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([next(sketches).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], ["doc_id", "text_key", "n_shingles", "set_id", "regions", "sketch"])
                at += len(sets)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key binary, n_shingles long, set_id binary, regions array<long>, sketch binary")


def text_key(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    column, owner = (np.cumsum(times > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[part], column[part] - first] = 1
        common += has @ has.T
    return common


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is connected to by similarities of ``percent`` or more."""
    common, sizes = overlaps(sets), np.array([len(s) for s in sets], np.float64)
    linked = 100 * common.astype(np.float64) >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    group = np.full(len(sets), -1)
    for i in range(len(sets)):
        if group[i] < 0:
            reached, new = linked[i].copy(), linked[i]
            while new.any():
                new = linked[new].any(0) & ~reached
                reached |= new
            group[reached] = i
    return group


def _linker(width: int, percent: int):
    def link(group: pa.Table) -> pa.Table:
        sets = [s for words, bounds in word_hashes(group.column("text").combine_chunks())
                for s in shingle_hashes(words, bounds, width)]
        component = group.column("component").combine_chunks()
        linked = pa.table({"a": component, "b": component.take(pa.array(linked_groups(sets, percent)))})
        return linked.filter(pc.not_equal(linked["a"], linked["b"]))

    return link


def _blocks(members: DataFrame, full: bool, done_trees: int = 0) -> DataFrame:
    """Members of regions that span several components, dealt into blocks to compare.

    A block holds a part of the region. In a ``full`` comparison, it joins a part of those
    outside the region's most frequent component with a part of all, for all such parts. Regions of the
    first ``done_trees`` trees that fit a block are left out.
    """
    region = ["tree", "region"]
    by_component = members.groupBy(*region, "component").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("digest"))
    regions = (by_component.groupBy(*region)
               .agg(F.sum("n").alias("size"), F.sum("digest").alias("digest"), F.count("*").alias("components"),
                    F.max(F.struct("n", "component")).alias("main"))
               .where("components > 1"))
    # Regions of different trees that have the same members are compared once.
    regions = regions.groupBy("size", "digest").agg(F.min(F.struct(*region, "main")).alias("r")).select(
        "r.tree", "r.region", F.ceil(F.col("size") / BLOCK).alias("parts"),
        F.ceil((F.col("size") - F.col("r.main.n")) / BLOCK).alias("apart_parts"),
        F.col("r.main.component").alias("main")).where((F.col("tree") >= done_trees) | (F.col("parts") > 1))
    rows = members.join(regions, region)
    part = F.pmod(F.xxhash64("node", "tree"), F.col("parts"))
    if not full:
        return rows.select(*region, part.alias("part"), F.lit(0).cast("long").alias("apart"), "node", "component")
    apart_part = F.pmod(F.xxhash64("tree", "node"), F.col("apart_parts"))
    to = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    with_all = rows.select(*region, part.alias("part"), F.explode(to(F.col("apart_parts"))).alias("apart"), "node", "component")
    apart = rows.where("component != main AND parts > 1").select(
        *region, F.explode(to(F.col("parts"))).alias("part"), apart_part.alias("apart"), "node", "component")
    return with_all.unionByName(apart).distinct()


def likely_linked(group: np.ndarray, tree: np.ndarray, sketch: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets have another one in their group, a run of equal values, that they may be linked to.

    Neighbours are compared first, then sets further apart, until a set has such a partner or none is
    left. Pairs that already share a region in an earlier tree don't count. A pair whose similarity is
    exactly ``percent`` agrees in fewer values than required here with a chance of about 2 in 10 million.
    """
    share, values = percent / 100, TREES * DEPTH
    least = np.floor(values * share - 5.5 * np.sqrt(values * share * (1 - share)))
    found = np.zeros(len(group), bool)
    left = np.arange(len(group))
    for step in range(1, len(group)):
        left = left[left < len(group) - step]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        pair = left[~(found[left] & found[left + step])]
        pair = pair[100 * np.minimum(size[pair], size[pair + step]) >= percent * np.maximum(size[pair], size[pair + step])]
        same = sketch[pair] == sketch[pair + step]
        together = same[:, :TREES] & same[:, TREES:].reshape(len(pair), TREES, DEPTH).all(2)
        first = np.where(together.any(1), together.argmax(1), TREES)
        pair = pair[(same[:, TREES:].sum(1) >= least) & (first >= tree[pair])]
        found[pair] = found[pair + step] = True
    return found


def _likely_candidates(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``candidates`` that may have a link in their region.

    Only sketches move. Large regions are compared in blocks, and regions with the same members once.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            block = rows["block"].to_numpy()
            whole = int(np.searchsorted(block == block[-1], True)) if len(block) else 0  # the last block may go on
            yield from decided(rows.slice(0, whole))
            held = rows.slice(whole)
        if held is not None:
            yield from decided(held)

    def decided(rows: pa.Table) -> list[pa.RecordBatch]:
        if not len(rows):
            return []
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(rows), -1)
        likely = likely_linked(rows["block"].to_numpy(), rows["tree"].to_numpy(), sketch, rows["n_shingles"].to_numpy(), percent)
        return rows.select(["tree", "region", "node"]).filter(pa.array(likely)).combine_chunks().to_batches()

    blocks = _blocks(candidates.withColumn("component", F.col("node")), full=True)
    block = F.xxhash64("tree", "region", "part", "apart").alias("block")
    return (blocks.select("tree", "region", "node", block).join(sets.select("node", "n_shingles", "sketch"), "node")
            .repartition("block").sortWithinPartitions("block", "sketch")
            .mapInArrow(choose, "tree int, region long, node binary").distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Columns: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable), ``kept`` (whether it is the row's
    own) and ``text_key`` (128-bit hash of the text). A text with fewer than ``width`` words is one shingle. Null, empty and blank
    texts are linked with nothing. Repeated rows are equal texts. Rows without an id link
    nothing and are kept. An empty table gives no rows.
    """
    signed = written(signatures(docs, width), "signatures")
    sets = (signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("set_id").alias("node"))
            .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("regions").alias("regions"),
                 F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    sets = written(sets, "sets")
    members = sets.select("node", F.posexplode("regions").alias("tree", "region"))
    shared = members.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")  # hashes of two trees never meet
    shared = broadcast_if_small(written(shared.select("region"), "shared-regions"))
    crowded = written(members.join(shared, "region"), "crowded-regions")
    candidates = written(_likely_candidates(crowded, sets, percent), "candidates")
    keys = written(candidates.select("node").distinct().join(sets.select("node", "first.*"), "node"), "candidate-keys")
    # One row of each set lends its text.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    texts = written(texts.join(broadcast_if_small(keys), ["doc_id", "text_key"]).select("node", "text"), "candidate-texts")

    found = None
    for trees, done in ((FIRST_TREES, 0), (TREES, FIRST_TREES)):
        labelled = candidates.where(F.col("tree") < trees)
        if found is not None:
            labelled = labelled.join(found, "node", "left")
        own = F.coalesce("component", "node") if found is not None else F.col("node")
        blocks = _blocks(labelled.select("tree", "region", "node", own.alias("component")), done > 0, done)
        # Rows that repeat an id and a text are combined in the exchange that the join needs anyway.
        one_each = texts.groupBy("node").agg(F.min("text").alias("text"))
        links = (blocks.join(one_each, "node").select("tree", "region", "part", "apart", "component", "text")
                 .groupBy("tree", "region", "part", "apart").applyInArrow(_linker(width, percent), "a binary, b binary"))
        if found is not None:
            links = links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
        found = components(links)

    grouped = sets.select("node", F.col("first.doc_id").alias("first_id")).join(found, "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select(F.col("node").alias("set_id"), "component_id")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_id", "text_key").join(labels, "set_id", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"),
                    "text_key"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the whole ``documents`` table by shingles of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), width=4)
