"""Subword (WordPiece) encoding of texts with a vocabulary table.

Control characters are dropped. Words are split on white space; each punctuation character
and each CJK ideograph is a word of its own. Case and accents are kept. Every word is cut
greedily from its start into the longest pieces that the vocabulary holds, where pieces after
the first carry ``##``. A word with an unmatched part, or with more than 100 characters,
becomes ``[UNK]``.

Each distinct word is cut once, whatever the number of texts that hold it: its possible pieces
are looked up in the vocabulary by a join, and the words of the texts then look up their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.session import stored

MAX_LEN = 25  # ids per encoded text, special tokens included
MAX_WORD_CHARS = 100

CONTROL = r"[\p{Cc}\p{Cf}\p{Co}\x{FFFD}&&[^\t\n\r]]"
PUNCTUATION = r"\p{P}$+<=>^`|~"
IDEOGRAPHS = (r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{2A6DF}\x{2A700}-\x{2B73F}"
              r"\x{2B740}-\x{2B81F}\x{2B820}-\x{2CEAF}\x{2F800}-\x{2FA1F}")
WORD = rf"[{PUNCTUATION}{IDEOGRAPHS}]|[^{PUNCTUATION}{IDEOGRAPHS}\s\p{{Z}}]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.regexp_extract_all(F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, ""), F.lit(WORD), F.lit(0))


class WordPieceEncoder:
    """Encodes texts with ``vocab``, a table of distinct ``token`` and their ``id``."""

    def __init__(self, vocab: DataFrame):
        self.vocab = vocab.select("token", F.col("id").cast("int").alias("id"))
        special = {r.token: r.id for r in self.vocab.where(F.col("token").isin("[PAD]", "[UNK]", "[CLS]", "[SEP]")).collect()}
        self.pad, self.unk, self.cls, self.sep = (special[t] for t in ("[PAD]", "[UNK]", "[CLS]", "[SEP]"))
        self.longest = self.vocab.agg(F.max(F.length("token"))).first()[0]

    def word_ids(self, distinct_words: DataFrame) -> DataFrame:
        """``word`` and ``ids`` of those words that the vocabulary covers from start to end."""
        n = F.length("word")
        starts = distinct_words.where(n.between(1, MAX_WORD_CHARS)).select("word", F.explode(F.sequence(F.lit(1), n)).alias("start"))
        lengths = F.sequence(F.lit(1), F.least(F.lit(self.longest), n - F.col("start") + 1))
        pieces = starts.select("word", "start", F.explode(lengths).alias("length"))
        token = F.concat(F.when(F.col("start") > 1, "##").otherwise(""), F.substr("word", F.col("start"), F.col("length")))
        # By start, longest first: the first piece that begins where the last one ended is taken.
        known = (pieces.withColumn("token", token).join(self.vocab, "token").groupBy("word")
                 .agg(F.sort_array(F.collect_list(F.struct("start", (-F.col("length")).alias("shorter"), "id"))).alias("pieces")))
        cut = F.aggregate(
            "pieces", F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("ids")),
            lambda done, p: F.when(p["start"] == done["next"], F.struct(
                (p["start"] - p["shorter"]).alias("next"), F.array_append(done["ids"], p["id"]).alias("ids"))).otherwise(done))
        return known.select("word", cut.alias("cut")).where(F.col("cut.next") == n + 1).select("word", "cut.ids")

    def encode(self, texts: DataFrame, keys: Sequence[str], text_col: str, limit: int) -> DataFrame:
        """``keys`` and the first ``limit`` subword ``ids`` of each text, without special tokens.

        ``keys`` tell the rows of ``texts`` apart. Null and empty texts have no ids.
        """
        # Every word has at least one id, so later words can't be among the first ids.
        placed = stored(texts.select(*keys, F.posexplode_outer(F.slice(words(F.col(text_col)), 1, limit)).alias("place", "word")))
        found = placed.join(self.word_ids(placed.select("word").distinct()), "word", "left")
        ids = F.when(F.col("word").isNull(), F.array().cast("array<int>")).otherwise(F.coalesce("ids", F.array(F.lit(self.unk))))
        return (found.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("place", ids.alias("ids")))).alias("words"))
                .select(*keys, F.slice(F.flatten("words.ids"), 1, limit).alias("ids")))

    def model_inputs(self, ids: Column, max_len: int = MAX_LEN) -> tuple[Column, Column, Column]:
        """``input_ids`` (``[CLS]`` + first max_len-2 ids + ``[SEP]``, padded with ``[PAD]``),
        ``attention_mask`` (1 on real positions) and all-zero ``token_type_ids``."""
        body = F.slice(ids, 1, max_len - 2)
        real = F.concat(F.array(F.lit(self.cls)), body, F.array(F.lit(self.sep)))
        pad = F.lit(max_len) - F.size(real)
        input_ids = F.concat(real, F.array_repeat(F.lit(self.pad), pad))
        mask = F.concat(F.array_repeat(F.lit(1), F.size(real)), F.array_repeat(F.lit(0), pad))
        types = F.array_repeat(F.lit(0), max_len)
        return input_ids, mask, types
