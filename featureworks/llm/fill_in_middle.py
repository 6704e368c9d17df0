"""Fill-in-the-middle training texts: a passage cut out of a text and moved to its end.

    <P>prefix<S>suffix<M>middle        form ``psm``
    <S>suffix<P>prefix<M>middle        form ``spm``

The texts of a batch are one array of bytes. Between two cuts all bytes move equally far, so a
difference array with one entry per cut, summed up, gives every byte its new place, and one scatter
builds all outputs. The way back reads the cuts from the markers and gathers the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.storage import table
from featureworks.llm.words import byte_groups

PREFIX, SUFFIX, MIDDLE = (np.frombuffer(m, np.uint8) for m in (b"<P>", b"<S>", b"<M>"))
MARK = 3
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of the bytes between consecutive bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).cast(pa.string())


def _places(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` bytes go if the run that begins at each of ``starts`` moves to its target.

    Runs cover all bytes in order; of runs with the same start, all but the last are empty.
    """
    shift = targets - starts
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shift, prepend=0))
    return np.arange(size) + np.cumsum(steps[:-1])


def scatter(data: np.ndarray, bounds: np.ndarray, first: np.ndarray, last: np.ndarray,
            form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the outputs of texts cut after ``first`` and ``last`` characters."""
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    start, end = bounds[:-1], bounds[1:]
    before = np.searchsorted(characters, start)
    plain, spm = form == PLAIN, form == SPM
    cut, back = (np.where(plain, end, characters[np.minimum(before + c, len(characters) - 1)]) for c in (first, last))
    prefix, middle, suffix = cut - start, back - cut, end - back
    out = np.concatenate([[0], np.cumsum(end - start + np.where(plain, 0, 3 * MARK))])
    at = out[:-1]
    to_prefix = at + np.where(plain, 0, np.where(spm, suffix + 2 * MARK, MARK))
    to_suffix = at + np.where(spm, MARK, prefix + 2 * MARK)
    to_middle = out[1:] - middle
    result = np.empty(out[-1], np.uint8)
    runs = np.stack([start, cut, back], 1).ravel(), np.stack([to_prefix, to_middle, to_suffix], 1).ravel()
    result[_places(*runs, len(data))] = data
    for mark, to in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        result[(to[~plain] - MARK)[:, None] + np.arange(MARK)] = mark
    return result, out


def gather(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts that outputs of ``scatter`` were made from."""
    start, end = bounds[:-1], bounds[1:]
    plain, spm = form == PLAIN, form == SPM

    def after(mark: np.ndarray) -> np.ndarray:
        """First byte behind the marker in each output; the text itself never holds one."""
        found = np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2]))
        owner = np.searchsorted(bounds, found, "right") - 1
        inside = (found + MARK <= end[owner]) & ~plain[owner]
        place = start.copy()
        place[owner[inside]] = found[inside] + MARK
        return place

    prefix, suffix, middle = after(PREFIX), after(SUFFIX), after(MIDDLE)
    prefix_size = np.where(plain, end - start, np.where(spm, middle, suffix) - MARK - prefix)
    suffix_size = np.where(plain, 0, np.where(spm, prefix, middle) - MARK - suffix)
    out = np.concatenate([[0], np.cumsum(end - start - np.where(plain, 0, 3 * MARK))])
    runs = np.stack([out[:-1], out[:-1] + prefix_size, out[1:] - suffix_size], 1).ravel(), np.stack([prefix, middle, suffix], 1).ravel()
    return data[_places(*runs, int(out[-1]))], out


def _rewrite(rows: DataFrame, source: str, target: str, arguments: list[str], change) -> DataFrame:
    """``rows`` with the text column ``source`` replaced by ``target``, changed group by group."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, bounds in byte_groups(batch.column(source)):
                part = batch.slice(at, len(bounds) - 1)
                given = [part.column(a).to_numpy(zero_copy_only=False) for a in arguments]
                columns = [*(part.column(c) for c in kept), _strings(*change(data, bounds, *given))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, target])
                at += len(part)

    kept = [c for c in rows.columns if c != source]
    schema = rows.drop(source).schema.add(target, "string")
    return rows.mapInArrow(apply, schema)


def cuts(doc_id: Column, text: Column, seed: int, plain_percent: int, spm_percent: int) -> list[Column]:
    """Length, form and both cuts of a text, drawn from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    n = F.length(text).cast("long")
    form = (F.when((n == 0) | text.rlike("<[PSM]>") | (draw[2] % 100 >= 100 - plain_percent), PLAIN)
            .when(draw[3] % 100 < spm_percent, SPM).otherwise(PSM))
    places = [d % (n + 1) for d in draw[:2]]
    return [n.alias("n"), form.alias("form"), F.least(*places).alias("first"), F.greatest(*places).alias("last")]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Training text of every row of ``docs`` (``doc_id`` and ``text``; other columns are not read).

    Columns: ``doc_id``, ``n`` (characters of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. ``plain_percent`` of the texts stay as they are,
    as do empty ones and those that hold a marker; ``spm_percent`` of the others start with the
    suffix. Null texts are empty, and a null id counts as empty text. Repeated rows are cut alike.
    An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", *cuts(F.col("doc_id"), text, seed, plain_percent, spm_percent), text.alias("text"))
    made = _rewrite(rows, "text", "output", ["first", "last", "form"], scatter)
    moved = lambda c: F.when(F.col("form") != PLAIN, c)
    return made.select("doc_id", "n", "form", moved(F.col("first")).alias("prefix_chars"),
                       moved(F.col("last") - F.col("first")).alias("middle_chars"), "output")


def restore(rows: DataFrame) -> DataFrame:
    """``rows`` with the original ``text`` beside the other columns, from ``output`` and ``form`` alone."""
    return _rewrite(rows.withColumn("source", F.col("output")), "source", "text", ["form"], gather)


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the training texts of the whole ``documents`` table and of the texts read back from them."""
    made = restore(fill_in_middle(table(spark, data_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("text", 256).alias("restored_sha256"))
