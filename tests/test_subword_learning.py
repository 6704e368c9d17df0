"""Learned vocabularies against a plain version that merges one pair after the other."""

import re
from collections import Counter

import pytest

from featureworks.operators import subword_learning as SL
from featureworks.operators.wordpiece import WordPieceEncoder, words
from featureworks.plans import posts


def plain_merges(word_counts, limit):
    held = {w: [c if i == 0 else "##" + c for i, c in enumerate(w)] for w in word_counts}
    done = []
    while len(done) < limit:
        pairs = Counter()
        for w, n in word_counts.items():
            for pair in zip(held[w], held[w][1:]):
                pairs[pair] += n
        if not pairs or max(pairs.values()) < 2:
            break
        best = min(p for p, n in pairs.items() if n == max(pairs.values()))
        done.append(best)
        for w, pieces in held.items():
            i = 0
            while i < len(pieces) - 1:
                if (pieces[i], pieces[i + 1]) == best:
                    pieces[i:i + 2] = [best[0] + re.sub("^##", "", best[1])]
                i += 1
    return done


@pytest.mark.parametrize("pairs, runs", [(1000, 10_000), (12, 10_000), (40, 30), (1, 1)])
def test_merges_equal_one_by_one_merging(spark, pairs, runs):
    # Made-up words with repeated letters, ties, and pieces that can be made in two ways.
    made_up = {"aaaaa": 3, "aaab": 3, "abab": 4, "abc": 5, "bcabc": 2, "xabc": 2, "éü😀": 2, "😀😀": 2, "b": 9, "banana": 6,
               "nab": 2, "cab": 3, "once": 1, "a" * 101: 5, "#": 4}
    texts = spark.createDataFrame([(" ".join([w] * n),) for w, n in made_up.items()] + [(None,), ("",)], "text string")
    got = SL.learn_merges(SL.word_pieces(texts, "text"), 40 if pairs > 1 else 6, pairs, runs)
    assert got == plain_merges({w: n for w, n in made_up.items() if len(w) <= 100}, 40 if pairs > 1 else 6)


def test_vocabulary_of_posts(spark, tiny):
    vocab = posts.learned_vocabulary(spark, tiny)
    got = {r.token: r.merge for r in vocab.collect()}
    cleaned = posts.cleaned(posts.posts(spark, tiny), posts.lexicon(spark, tiny))
    counts = Counter(w for r in cleaned.select(words(cleaned.clean_text).alias("w")).collect() for w in r.w if len(w) <= 100)
    want = {t: None for t in ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")}
    want |= {c if i == 0 else "##" + c: 0 for w in counts for i, c in enumerate(w)}
    for number, pair in enumerate(plain_merges(counts, 1000), 1):
        want.setdefault(pair[0] + re.sub("^##", "", pair[1]), number)
    assert got == want
    assert vocab.select("id").distinct().count() == len(got)
    encoder = WordPieceEncoder(vocab)
    ids = [i for r in encoder.encode(cleaned, ["id", "side"], "clean_text", 10_000).collect() for i in r.ids]
    assert encoder.unk not in ids or any(len(w) > 100 for r in cleaned.collect() for w in r.clean_text.split())


def test_no_words_leave_the_special_tokens(spark):
    vocab = SL.learn_vocabulary(spark.createDataFrame([(None,)], "text string"), "text")
    assert {r.token: r.id for r in vocab.collect()} == SL.SPECIAL
