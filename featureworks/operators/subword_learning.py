"""Learning a subword vocabulary by merging the most frequent neighbouring pieces.

A word starts as one piece per character, all but the first marked with ``##``. Each merge joins the
pair of neighbours that stands in most places; ties go to the smallest left, then right piece.

One pass over the words yields many merges. A new piece's neighbours stand together at most as often as
the pieces at that border did before. So until a merge is rarer than the pairs left out, all merges
happen inside runs of frequent pairs, and the counts of the distinct runs are enough to choose them.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.wordpiece import MAX_WORD_CHARS, words
from featureworks.session import stored

SPECIAL = {"[PAD]": 0, "[UNK]": 100, "[CLS]": 101, "[SEP]": 102, "[MASK]": 103}
OPEN, CLOSE, CUT = "\x01", "\x02", "\x03"  # around each piece, and between runs; words hold no control characters
PAIRS, RUNS = 1000, 10_000  # at most so many frequent pairs and distinct runs reach the Spark driver in a pass

Pair = tuple[str, str]


def word_pieces(texts: DataFrame, text_col: str) -> DataFrame:
    """Each distinct word as its starting ``pieces``, in one string, with its number ``n`` of places."""
    counts = (texts.select(F.explode(words(F.col(text_col))).alias("word"))
              .where(F.length("word") <= MAX_WORD_CHARS).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    later = F.regexp_replace(F.substring("word", 2, MAX_WORD_CHARS), "(.)", f"{OPEN}##$1{CLOSE}")
    return counts.select(F.concat(F.lit(OPEN), F.substring("word", 1, 1), F.lit(CLOSE), later).alias("pieces"), "n")


def _pieces() -> Column:
    return F.split(F.btrim("pieces", F.lit(OPEN + CLOSE)), CLOSE + OPEN)


def frequent_pairs(pieces: DataFrame, limit: int) -> list[tuple[Pair, int]]:
    """The first ``limit`` pairs that stand in two places or more, most frequent first."""
    p = _pieces()
    pairs = F.arrays_zip(F.slice(p, 1, F.size(p) - 1).alias("a"), F.slice(p, 2, F.size(p)).alias("b"))
    found = (pieces.where(F.size(p) > 1).select(F.inline(pairs).alias("a", "b"), "n").groupBy("a", "b")
             .agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "a", "b").limit(limit))
    return [((r.a, r.b), r.n) for r in found.collect()]


def runs_of(pieces: DataFrame, pairs: list[Pair], limit: int) -> list[tuple[list[str], int]]:
    """Distinct longest runs of pieces whose neighbours all are ``pairs``, with their places; at most ``limit``."""
    p = _pieces()
    known = [a + OPEN + b for a, b in pairs]
    joined = F.transform(p, lambda piece, i: F.concat(
        F.when(i == 0, "").when(F.concat(F.get(p, i - 1), F.lit(OPEN), piece).isin(known), OPEN).otherwise(CUT), piece))
    runs = pieces.select(F.explode(F.split(F.array_join(joined, ""), CUT)).alias("run"), "n")
    counts = runs.where(F.contains("run", F.lit(OPEN))).groupBy("run").agg(F.sum("n").alias("n")).limit(limit)
    return [(r.run.split(OPEN), r.n) for r in counts.collect()]


def merge_pair(run: list[str], pair: Pair) -> list[str]:
    """``run`` with each ``pair``, from left to right, as one piece."""
    out, i = [], 0
    while i < len(run):
        if tuple(run[i:i + 2]) == pair:
            out.append(merged(pair))
            i += 2
        else:
            out.append(run[i])
            i += 1
    return out


def merged(pair: Pair) -> str:
    return pair[0] + pair[1].removeprefix("##")


def choose_merges(runs: list[tuple[list[str], int]], rarest: int, made: set[str], limit: int) -> list[Pair]:
    """The next merges in order, at most ``limit``, as far as ``runs`` tell them.

    Pairs outside the runs stand in ``rarest`` places at most. The first merge is always known. A piece that was
    ``made`` before can have neighbours outside the runs, so it ends the list.
    """
    counts, holders = Counter(), defaultdict(set)

    def count(i: int, sign: int) -> None:
        run, n = runs[i]
        for pair in zip(run, run[1:]):
            counts[pair] += sign * n
            holders[pair].add(i)

    runs = list(runs)
    for i in range(len(runs)):
        count(i, 1)
    chosen = []
    while len(chosen) < limit and counts:
        pair = min(counts, key=lambda p: (-counts[p], p))
        if counts[pair] < 2 or (chosen and counts[pair] <= rarest):
            break
        chosen.append(pair)
        if merged(pair) in made:
            break
        made.add(merged(pair))
        for i in holders.pop(pair):
            count(i, -1)
            runs[i] = (merge_pair(runs[i][0], pair), runs[i][1])
            count(i, 1)
        del counts[pair]
    return chosen


def apply_merges(pieces: DataFrame, merges: list[Pair]) -> DataFrame:
    """``pieces`` after ``merges``, in order."""
    wrap = lambda *parts: F.lit("".join(OPEN + part + CLOSE for part in parts))
    steps = F.array(*[F.array(wrap(*pair), wrap(merged(pair))) for pair in merges])
    return pieces.select(F.aggregate(steps, F.col("pieces"), lambda word, s: F.replace(word, s[0], s[1])).alias("pieces"), "n")


def learn_merges(pieces: DataFrame, merges: int, pairs: int = PAIRS, runs: int = RUNS) -> list[Pair]:
    """The first ``merges`` merges, fewer if no pair stands in two places any more.

    ``pairs`` and ``runs`` bound what one pass collects. They change the number of passes, not the result.
    """
    done: list[Pair] = []
    made: set[str] = set()
    while len(done) < merges:
        top = frequent_pairs(pieces, pairs + 1)
        if not top:
            break
        rarest = top[-1][1] if len(top) > pairs else 1
        frequent = [pair for pair, n in top if n > rarest]
        while len(frequent) > 1 and len(found := runs_of(pieces, frequent, runs + 1)) > runs:
            frequent = frequent[:len(frequent) // 2]
            rarest = top[len(frequent)][1]
        chosen = choose_merges(found, rarest, made, merges - len(done)) if len(frequent) > 1 else [top[0][0]]
        made.update(map(merged, chosen))
        done += chosen
        pieces = stored(apply_merges(pieces, chosen))
    return done


def learn_vocabulary(texts: DataFrame, text_col: str, merges: int = 1000) -> DataFrame:
    """``token``, ``id`` and ``merge`` of a vocabulary learned from all words of ``texts``.

    ``merge`` is the number of the merge that first made a token, 0 for single characters and null for the
    special tokens. Words of more than 100 characters are left out. Without words, the special tokens are left.
    """
    spark = texts.sparkSession
    pieces = stored(word_pieces(texts, text_col))
    single = [r.token for r in pieces.select(F.explode(_pieces()).alias("token")).distinct().collect()]  # at most two a character
    first: dict[str, int] = {token: 0 for token in sorted(single)}
    for number, pair in enumerate(learn_merges(pieces, merges), 1):
        first.setdefault(merged(pair), number)
    rows = [(token, i, None) for token, i in SPECIAL.items()]
    rows += [(token, i, merge) for i, (token, merge) in enumerate(first.items(), max(SPECIAL.values()) + 1)]
    return spark.createDataFrame(rows, "token string, id int, merge int")
