"""Packing of tokenized documents into training sequences of bounded length.

Documents are laid end to end in table order and cut into sequences. The cuts are chosen by
dynamic programming over the ends of documents, sentences and clauses: the cost of a plan is
its padding plus a penalty for each document that is cut. The best last cut within reach comes
from a monotone queue, so the work grows with the number of sentences only.

Each task packs its own part of the table, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.storage import table

#: Costs of cuts inside a document, in padding tokens: after a sentence, a clause, and elsewhere.
SENTENCE_CUT, CLAUSE_CUT, OTHER_CUT = 2, 6, 12
#: Sequences of these lengths need no padding.
UNPADDED = (256, 512)
#: Tokens that a task plans at a time, and words whose ids it remembers.
PLAN_TOKENS, REMEMBERED = 1 << 19, 500_000
#: Documents that are encoded together.
ENCODED_TOGETHER = 256
END_OF_DOCUMENT = 0
#: How byte-level tokenizers with English contractions split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    Byte-level tokenizers split texts before a space that stands between words, so the ids of
    a word with its space don't depend on its neighbours and are remembered. Texts with other
    runs of white space at such a place, or with a special token, are encoded whole.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        pieces = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.special = {"<|endoftext|>": len(pieces)}
        self.tokenizer = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=pieces, special_tokens=self.special)
        self.cut_costs = np.full(len(pieces) + 1, OTHER_CUT)
        self.cut_costs[[i for piece, i in pieces.items() if re.search(rb"[,;:|]", piece)]] = CLAUSE_CUT
        self.cut_costs[[i for piece, i in pieces.items() if re.search(rb"[.!?\n]", piece)]] = SENTENCE_CUT
        self.starts_word = np.zeros(len(pieces) + 1, bool)
        self.starts_word[[i for piece, i in pieces.items() if piece.startswith(b" ")]] = True
        self.known: dict[str, bytes] = {}
        self.loose: set[str] = {""}  # words after which white space may join that of the next

    def _ids(self, text: str) -> np.ndarray:
        return self.tokenizer.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words with a space before them, encoded as one text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        self.loose.update(word for word in new if word[-1:].isspace())
        if new := [word for word in new if word not in self.loose]:
            ids = self._ids(" " + " ".join(new))
            data, starts = ids.tobytes(), (4 * np.flatnonzero(self.starts_word[ids])).tolist()
            self.known.update(zip(new, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [[] if any(s in text for s in self.special) else text.split(" ") for text in texts]
        self._learn(set().union(*words))
        return [b"".join([self._ids(w[0]).tobytes(), *map(self.known.__getitem__, w[1:])])
                if w and self.loose.isdisjoint(w) else self._ids(text).tobytes() for text, w in zip(texts, words)]


def plan_cuts(ends: np.ndarray, penalties: np.ndarray, length: int, last: bool) -> list[int]:
    """Ends of the sequences that cover a run of tokens at the least cost.

    ``ends`` are the places that may be cut, ascending, the last one being the end of the run,
    with their penalties. Gaps longer than ``length`` are cut at its multiples. Unless this is
    the ``last`` run, what follows the cheapest cut near its end is left for the next run.
    """
    gaps = np.diff(ends, prepend=0)
    if (gaps > length).any():
        starts = ends - gaps
        extra = np.concatenate([np.arange(s + length, e, length) for s, e in zip(starts[gaps > length], ends[gaps > length])])
        order = np.argsort(np.concatenate([ends, extra]), kind="stable")
        ends = np.concatenate([ends, extra])[order]
        penalties = np.concatenate([penalties, np.full(len(extra), OTHER_CUT)])[order]
    places = np.concatenate([[0], ends])
    exact: dict[int, list[int]] = {}
    for size in [size for size in UNPADDED if size <= length]:
        start = np.searchsorted(places, places - size)
        for i in np.flatnonzero(places[start] == places - size).tolist():
            exact.setdefault(i, []).append(int(start[i]))

    at, penalty = places.tolist(), [0, *penalties.tolist()]
    cost, before = [0] * len(at), [0] * len(at)
    reach: deque[int] = deque()  # starts within reach, by rising cost plus place
    for i in range(1, len(at)):
        value = cost[i - 1] + at[i - 1]
        while reach and cost[reach[-1]] + at[reach[-1]] >= value:
            reach.pop()
        reach.append(i - 1)
        while at[reach[0]] < at[i] - length:
            reach.popleft()
        start = reach[0]
        best = cost[start] + length - at[i] + at[start]
        for other in exact.get(i, ()):
            if cost[other] < best:
                best, start = cost[other], other
        cost[i], before[i] = best + penalty[i], start
    i = len(at) - 1
    if not last:
        near = int(np.searchsorted(places, places[-1] - length))
        i = min(range(max(near, 1), len(at)), key=lambda k: (cost[k] - at[k] / length, -k))
    cuts = []
    while i:
        cuts.append(at[i])
        i = before[i]
    return cuts[::-1]


class _Run:
    """Documents of a task that are not packed yet."""

    def __init__(self, encoder: Encoder, length: int, first_sequence: int):
        self.encoder, self.length, self.sequence = encoder, length, first_sequence
        self.ids, self.docs, self.size = [], [], 0  # docs: id, tokens before, tokens left, all tokens

    def add(self, doc_id: int | None, ids: bytes) -> None:
        ids += END_OF_DOCUMENT.to_bytes(4, "little")
        self.ids.append(ids)
        self.docs.append((doc_id, 0, len(ids) // 4, len(ids) // 4))
        self.size += len(ids) // 4

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of the planned sequences: the columns of ``pack`` in order."""
        if not self.size:
            return []
        data = b"".join(self.ids)
        doc_ends = np.cumsum([d[2] for d in self.docs])
        costs = self.encoder.cut_costs[np.frombuffer(data, "<u4")]
        costs[doc_ends - 1] = 0
        ends = np.flatnonzero(costs < OTHER_CUT)
        cuts = plan_cuts(ends + 1, costs[ends], self.length, last)
        pieces, doc, at = [], 0, 0
        for cut in cuts:
            offset = 0
            while at < cut:
                doc_id, before, left, tokens = self.docs[doc]
                size = min(left, cut - at)
                pieces.append((self.sequence, offset, doc_id, before, size, tokens, data[4 * at:4 * (at + size)]))
                self.docs[doc] = (doc_id, before + size, left - size, tokens)
                doc, at, offset = doc + (size == left), at + size, offset + size
            self.sequence += 1
        self.ids, self.docs, self.size = [data[4 * at:]], self.docs[doc:], self.size - at
        return pieces


SCHEMA = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


def pack(docs: DataFrame, ranks_file: str, length: int = 1024) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    One row per piece of a document in a sequence: ``sequence_id``, ``offset`` in it, ``doc_id``,
    ``start`` in the document, ``length``, ``doc_tokens`` and the ``ids`` as little-endian 32-bit
    integers. Every document ends with the id 0, so null and empty texts have one token. Every
    row is packed once, repeated rows and rows without an id too. ``ranks_file`` holds the
    merge ranks of a byte-level tokenizer and is read by the driver.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in SCHEMA.split(", ")])
        rows = lambda pieces: pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*pieces), schema)], schema=schema)
        encoder = Encoder(ranks)
        left = _Run(encoder, length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, len(batch), ENCODED_TOGETHER):
                part = batch.slice(first, ENCODED_TOGETHER)
                texts = part.column("text").fill_null("").to_pylist()
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    left.add(doc_id, ids)
                if left.size >= PLAN_TOKENS and (pieces := left.pack(last=False)):
                    yield rows(pieces)
        if pieces := left.pack(last=True):
            yield rows(pieces)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table and list the pieces with a checksum of their ids."""
    pieces = pack(table(spark, data_dir, "documents"), ranks_file or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
