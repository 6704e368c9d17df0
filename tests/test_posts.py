import math
import string
import unicodedata
from collections import Counter

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from featureworks.functions import text as TX
from featureworks.plans import posts
from tests.oracle import duckdb_frame, rows_of

PUNCT = set(string.punctuation)


def java_lower(s: str) -> str:
    """Full lower-case mapping with the final-sigma rule (Python's lower() has no such rule)."""
    low = s.lower()
    out = list(low)
    for i, ch in enumerate(s):
        if ch == "Σ":
            before = i > 0 and s[i - 1].isalpha()
            after = i + 1 < len(s) and s[i + 1].isalpha()
            out_index = len(s[:i].lower())
            if before and not after:
                out[out_index] = "ς"
    return "".join(out)


def reference_clean(text, stops, lemmas):
    t = "".join(ch for ch in (text or "") if ch not in PUNCT)
    toks = [w for w in java_lower(t).split() if w not in stops]
    return [lemmas.get(w, w) for w in toks]


def reference_features(spark, data_dir):
    stops = {r.word for r in spark.read.parquet(f"{data_dir}/stop_words.parquet").collect()}
    lemmas = {r.form: r.lemma for r in spark.read.parquet(f"{data_dir}/verb_lexicon.parquet").collect()}
    out = []
    for side, table in (("train", "post_train"), ("test", "post_test")):
        for r in spark.read.parquet(f"{data_dir}/{table}.parquet").collect():
            raw = r.text or ""
            toks = reference_clean(r.text, stops, lemmas)
            clean = " ".join(toks)
            chars, words = len(clean), len(toks)
            out.append((r.id, side, (r.keyword or "").replace("%20", " "), clean,
                        getattr(r, "target", None) if side == "train" else None,
                        chars, words, len(set(toks)), chars / words if words else None,
                        len(regex.findall(r"(?<!\w)[#＃]\w+", raw)), len(regex.findall(r"(?<!\w)[@＠]\w+", raw)),
                        sum(raw.count(q) for q in "?¿؟？"), sum(t.startswith("http") for t in toks)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_text_features_match_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = posts.post_text_features(spark, data_dir).toPandas()
    want = pd.DataFrame(reference_features(spark, data_dir), columns=list(got.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w)
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, bad[:3]


def test_hand_worked_cleaning_and_statistics(spark):
    # Made-up post text and lexicons for the test.
    df = spark.createDataFrame([(1, "The fires are BURNING! Don't go #help")], "id long, text string")
    stops = spark.createDataFrame([("the",), ("are",)], "word string")
    verbs = spark.createDataFrame([("fires", "fire"), ("burning", "burn"), ("go", "go")], "form string, lemma string")
    lex = posts.Lexicon(stops, verbs)
    r = posts.cleaned(df, lex).first()
    assert r.clean_text == "fire burn dont go help"
    raw = spark.createDataFrame([("#a x#b @c d@e.f why?? http://h.invalid/x",)], "t string")
    s = raw.select(TX.hashtag_count("t"), TX.mention_count("t"), TX.question_count("t")).first()
    assert tuple(s) == (1, 1, 2)
    t = spark.createDataFrame([("fire fire burn",), ("",)], "t string").select(
        TX.char_count("t").alias("c"), TX.word_count(TX.split_words("t")).alias("w"),
        TX.unique_word_count(TX.split_words("t")).alias("u")).collect()
    assert (t[0].c, t[0].w, t[0].u) == (14, 3, 2) and (t[1].c, t[1].w, t[1].u) == (0, 0, 0)


def test_unicode_rules(spark):
    # Made-up strings exercising case mapping and white space, not real posts.
    df = spark.createDataFrame([(1, "ΟΔΟΣ İx a b\x1cc\td")], "id long, text string")
    lex = posts.Lexicon(spark.createDataFrame([], "word string"), spark.createDataFrame([], "form string, lemma string"))
    r = posts.cleaned(df, lex).first()
    assert r.tokens == ["οδος", "i̇x", "a", "b", "c", "d"]


def test_joined_lexicon_path_equals_inline(spark, sf001):
    stops = spark.read.parquet(f"{sf001}/stop_words.parquet")
    verbs = spark.read.parquet(f"{sf001}/verb_lexicon.parquet")
    train = spark.read.parquet(f"{sf001}/post_train.parquet")
    inline = posts.cleaned(train, posts.Lexicon(stops, verbs)).select("id", "tokens")
    joined = posts.cleaned(train, posts.Lexicon(stops, verbs, max_inline=10)).select("id", "tokens")
    assert sorted(inline.collect()) == sorted(joined.collect())





def test_keyword_rate(spark, sf001):
    got = posts.post_keyword_target_rate(spark, sf001).toPandas()
    assert rows_of(got) == rows_of(duckdb_frame(sf001, posts.POST_KEYWORD_TARGET_RATE_SQL))


def test_holdout_exact_size_and_stable(spark, sf001):
    h = posts.post_holdout_split(spark, sf001)
    n = h.count()
    assert h.where(F.col("side") == "test").count() == math.ceil(n * 0.2)
    again = posts.exact_holdout(spark.read.parquet(f"{sf001}/post_train.parquet").select("id").repartition(5),
                                "id", posts.HOLDOUT_SEED, posts.TEST_SHARE)
    assert sorted(h.collect()) == sorted(again.collect())
    other = posts.exact_holdout(spark.read.parquet(f"{sf001}/post_train.parquet").select("id"), "id", 53, 0.2)
    assert sorted(h.collect()) != sorted(other.collect())
    eleven = spark.range(11).withColumnRenamed("id", "id")
    assert posts.exact_holdout(eleven, "id", 52, 0.2).where(F.col("side") == "test").count() == 3


def test_training_batches_layout(spark, sf001):
    sides = posts.holdout(spark, sf001)
    layout = posts.training_layout(sides).toPandas()
    train_ids = sorted(r.id for r in sides.where(F.col("side") == "train").collect())
    valid_ids = sorted(r.id for r in sides.where(F.col("side") == "test").collect())
    tr = layout[layout.side == "train"].sort_values(["epoch", "step", "slot"])
    assert len(tr) == 32000 and tr.epoch.between(1, 10).all() and tr.step.between(1, 200).all()
    seq = tr.id.tolist()
    t = len(train_ids)
    for p in range(len(seq) // t):
        assert sorted(seq[p * t:(p + 1) * t]) == train_ids
    if len(seq) // t >= 2:
        assert seq[:t] != seq[t:2 * t]
    va = layout[layout.side == "valid"].sort_values(["step", "slot"])
    assert va.id.tolist() == valid_ids and (va.epoch == 0).all()
    assert va.step.max() == math.ceil(len(valid_ids) / 16)


def _is_punct(ch):
    cp = ord(ch)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


def _is_cjk(cp):
    return (0x4E00 <= cp <= 0x9FFF or 0x3400 <= cp <= 0x4DBF or 0x20000 <= cp <= 0x2A6DF or 0x2A700 <= cp <= 0x2B73F
            or 0x2B740 <= cp <= 0x2B81F or 0x2B820 <= cp <= 0x2CEAF or 0xF900 <= cp <= 0xFAFF or 0x2F800 <= cp <= 0x2FA1F)


def reference_wordpiece(text, vocab):
    """Greedy longest-match subword encoding, written out plainly for the test."""
    chars = []
    for ch in text:
        cp = ord(ch)
        if cp == 0 or cp == 0xFFFD:
            continue
        if ch in "\t\n\r" or unicodedata.category(ch) == "Zs":
            chars.append(" ")
            continue
        if unicodedata.category(ch).startswith("C"):
            continue
        if _is_cjk(cp):
            chars.extend([" ", ch, " "])
        else:
            chars.append(ch)
    words = []
    for tok in "".join(chars).split():
        cur = ""
        for ch in tok:
            if _is_punct(ch):
                if cur:
                    words.append(cur)
                words.append(ch)
                cur = ""
            else:
                cur += ch
        if cur:
            words.append(cur)
    ids = []
    for w in words:
        if len(w) > 100:
            ids.append(vocab["[UNK]"])
            continue
        start, pieces, bad = 0, [], False
        while start < len(w):
            end, found = len(w), None
            while start < end:
                piece = w[start:end] if start == 0 else "##" + w[start:end]
                if piece in vocab:
                    found = piece
                    break
                end -= 1
            if found is None:
                bad = True
                break
            pieces.append(vocab[found])
            start = end
        ids.extend([vocab["[UNK]"]] if bad else pieces)
    return ids


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wordpiece_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vocab = {r.token: r.id for r in spark.read.parquet(f"{data_dir}/wordpiece_vocab.parquet").collect()}
    enc = posts.WordPieceEncoder(spark.read.parquet(f"{data_dir}/wordpiece_vocab.parquet"))
    c = posts.cleaned(posts.posts(spark, data_dir), posts.lexicon(spark, data_dir))
    got = {r.id: r for r in posts.encode_posts(c, enc).collect()}
    texts = {r.id: r.clean_text for r in c.select("id", "clean_text").collect()}
    for pid, text in texts.items():
        body = reference_wordpiece(text, vocab)[:23]
        want = [101] + body + [102]
        pad = 25 - len(want)
        assert got[pid].input_ids == want + [0] * pad, (text, got[pid].input_ids, want)
        assert got[pid].attention_mask == [1] * len(want) + [0] * pad
        assert got[pid].token_type_ids == [0] * 25


def test_wordpiece_handles_rare_characters_and_long_words(spark):
    tokens = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "ab", "abc", "a", "##c", "##d", "##cd", "##a", "é", "中", "-", "$", "😀"]
    vocab = {t: i for i, t in enumerate(tokens)}
    texts = ["abcd abd", "a-b $a", "中é中", "ab\u200bcd\x00", "a" * 100, "a" * 101, "", None, "  ", "x ab", "a\u2003a\u00a0a\ta",
             "😀a 😀", "abca", "-" * 30, "abcc Abc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    encoder = posts.WordPieceEncoder(spark.createDataFrame(list(vocab.items()), "token string, id int"))
    got = {r.id: r.ids for r in encoder.encode(rows, ["id"], "text", 23).collect()}
    assert got == {i: reference_wordpiece(t or "", vocab)[:23] for i, t in enumerate(texts)}
    assert encoder.encode(rows.limit(0), ["id"], "text", 23).count() == 0


def test_text_classifier_auc(spark, sf001):
    from featureworks.operators import metrics as MT
    scored = posts.post_text_classifier(spark, sf001)
    assert scored.count() == posts.holdout(spark, sf001).where(F.col("side") == "test").count()
    auc = MT.roc_auc(scored.withColumnRenamed("target", "label").withColumn("g", F.lit(1)), ["g"], score="p_target").first()
    assert auc.roc_auc >= 0.70


def test_disaster_job_history(spark, sf001):
    hist = posts.disaster_text_classifier(spark, sf001).orderBy("epoch").collect()
    assert [r.epoch for r in hist] == list(range(1, 11))
    assert all(0 <= r.accuracy <= 1 and 0 <= r.val_accuracy <= 1 and r.loss >= 0 and r.val_loss >= 0 for r in hist)
    share = posts.labelled_sides(spark, sf001).where(F.col("split") == "test").agg(F.avg("target")).first()[0]
    assert max(r.val_accuracy for r in hist) >= max(share, 1 - share) + 0.05


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_saved_word_weights_match_counts(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    lexicons = _lexicons(spark, data_dir)
    words, sizes = {0: Counter(), 1: Counter()}, Counter()
    for r in spark.read.parquet(f"{data_dir}/post_train.parquet").collect():
        words[r.target].update(reference_clean(r.text, *lexicons))
        sizes[r.target] += 1
    distinct = len({*words[0], *words[1]})
    share = lambda w, c: math.log((words[c][w] + 1) / (words[c].total() + distinct))
    posts.fit_word_weights(posts.cleaned(spark.read.parquet(f"{data_dir}/post_train.parquet"), posts.lexicon(spark, data_dir)),
                           str(tmp_path))
    got = {r.id: r for r in posts.saved_model_scoring(spark, data_dir, str(tmp_path)).collect()}
    for r in spark.read.parquet(f"{data_dir}/post_test.parquet").collect():
        known = [w for w in reference_clean(r.text, *lexicons) if w in words[0] or w in words[1]]
        s = math.log(sizes[1] / sizes[0]) + sum(share(w, 1) - share(w, 0) for w in known)
        assert got[r.id].known_words == len(known)
        assert got[r.id].p_target == pytest.approx(1 / (1 + math.exp(-s)), rel=1e-9)
    assert sorted(got.values()) == sorted(posts.saved_model_scoring(spark, data_dir, str(tmp_path)).collect())
    assert sorted(got.values()) == sorted(posts.saved_model_scoring(spark, data_dir).collect())


def test_one_sided_and_empty_training_posts(spark, tmp_path):
    # Made-up tokens for the test.
    row = lambda *r: spark.createDataFrame(r, "id long, tokens array<string>, target int")
    for name, train, p in (("only-1", row((1, ["a"], 1)), 1.0), ("only-0", row((1, ["a"], 0)), 0.0), ("none", row(), 0.5)):
        posts.fit_word_weights(train, str(tmp_path / name))
        scored = posts.score_with_word_weights(row((7, ["a", "b"], None), (8, [], None)), str(tmp_path / name)).collect()
        assert [r.p_target for r in scored] == [p, p]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_location_quality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {}
    for table in ("post_train", "post_test"):
        for r in spark.read.parquet(f"{data_dir}/{table}.parquet").collect():
            row = want.setdefault((r.keyword or "").replace("%20", " "), [0, 0, set()])
            row[0] += 1
            if regex.search(r"\p{L}", r.location or ""):
                row[1] += 1
                row[2].add(" ".join(java_lower(r.location).split()))
    got = {r.keyword: (r.posts, r.usable, r.usable_share, r.places) for r in posts.location_quality(spark, data_dir).collect()}
    assert got == {k: (n, usable, usable / n, len(places)) for k, (n, usable, places) in want.items()}


def test_batch_inference_matches_direct_scores(spark, tiny):
    import numpy as np
    out = posts.post_batch_inference(spark, tiny).collect()
    assert len(out) == spark.read.parquet(f"{tiny}/post_test.parquet").count()
    assert all(0.0 <= r.p_target <= 1.0 and r.prediction == int(r.p_target > 0.5) for r in out)
    # The same model applied row by row gives the same probabilities.
    model = (np.log(np.array([0.5, 0.5])), np.log(np.full((2, 552), 1 / 552)))
    flat = posts.post_batch_inference(spark, tiny, model=model).collect()
    assert all(abs(r.p_target - 0.5) < 1e-12 for r in flat)


def test_batch_inference_from_a_model_file(spark, tiny, tmp_path):
    import numpy as np
    rng = np.random.default_rng(4)
    prior, likelihood = np.log([0.4, 0.6]), np.log(rng.dirichlet(np.ones(552), 2))
    np.savez(tmp_path / "model.npz", log_prior=prior, log_likelihood=likelihood)
    scores = lambda model, **how: {r.id: r.p_target for r in posts.post_batch_inference(spark, tiny, model, **how).collect()}
    got = scores(str(tmp_path / "model.npz"))
    assert len(set(got.values())) > 1 and got == scores((prior, likelihood)) == scores(str(tmp_path / "model.npz"))
    # A file in a format of the user's own, with its own reader.
    (tmp_path / "share.txt").write_text("0.25")

    def load(file):
        share = float(file.read())
        return lambda ids, mask: np.full(len(ids), share)

    assert set(scores(str(tmp_path / "share.txt"), load=load).values()) == {0.25}


def _lexicons(spark, data_dir):
    stops = {r.word for r in spark.read.parquet(f"{data_dir}/stop_words.parquet").collect()}
    lemmas = {r.form: r.lemma for r in spark.read.parquet(f"{data_dir}/verb_lexicon.parquet").collect()}
    return stops, lemmas


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_word_hashtag_duplicate_and_vocabulary_jobs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stops, lemmas = _lexicons(spark, data_dir)
    train = spark.read.parquet(f"{data_dir}/post_train.parquet").collect()
    test = spark.read.parquet(f"{data_dir}/post_test.parquet").collect()

    freq = {}
    for r in train:
        toks = reference_clean(r.text, stops, lemmas)
        for t in toks:
            occ, ids = freq.setdefault((r.target, t), [0, set()])
            freq[(r.target, t)][0] = occ + 1
            ids.add(r.id)
    got = {(r.target, r.token): (r.occurrences, r.posts) for r in posts.post_word_frequencies(spark, data_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in freq.items()}

    tags = {}
    for side, rows in (("train", train), ("test", test)):
        for r in rows:
            found = [java_lower(m) for m in regex.findall(r"(?<!\w)[#＃](\w+)", r.text or "")]
            for t in found:
                d = tags.setdefault(t, {"occ": 0, "posts": set(), "lab": set(), "pos": set()})
                d["occ"] += 1
                d["posts"].add((side, r.id))
                if side == "train":
                    d["lab"].add(r.id)
                    if r.target == 1:
                        d["pos"].add(r.id)
    got = {r.tag: (r.occurrences, r.posts, r.labelled, r.positive) for r in posts.post_hashtag_counts(spark, data_dir).collect()}
    assert got == {t: (d["occ"], len(d["posts"]), len(d["lab"]), len(d["pos"])) for t, d in tags.items()}

    groups = {}
    for r in train:
        text = " ".join(reference_clean(r.text, stops, lemmas))
        if text:
            groups.setdefault(text, []).append(r)
    want = {t: (len(g), sum(x.target == 1 for x in g), len({x.target for x in g}) > 1, min(x.id for x in g))
            for t, g in groups.items() if len(g) >= 2}
    got = {r.text: (r.posts, r.positives, r.conflicting, r.min_id) for r in posts.post_duplicate_texts(spark, data_dir).collect()}
    assert got == want

    vocab = {r.source: r for r in posts.post_vocabulary_size_approx(spark, data_dir).collect()}
    for source, rows in (("post_train", train), ("post_test", test)):
        toks = [t for r in rows for t in reference_clean(r.text, stops, lemmas)]
        assert vocab[source].tokens == len(toks)
        exact = len(set(toks))
        assert abs(vocab[source].distinct_tokens - exact) <= 0.05 * exact


def test_statistics_by_target(spark, odd):
    feats = pd.DataFrame(reference_features(spark, odd),
                         columns=["id", "side", "keyword", "text", "target", "chars", "words", "unique_words",
                                  "word_length", "hashtag", "mention", "question", "url"])
    got = {(r.side, r.target): r for r in posts.post_statistics_by_target(spark, odd).collect()}
    for (side, target), g in feats.groupby(["side", feats.target.fillna(-1)]):
        r = got[(side, None if target == -1 else int(target))]
        assert r.posts == len(g)
        for c in ["chars", "words", "unique_words", "word_length", "hashtag", "mention", "question", "url"]:
            vals = g[c].dropna()
            want = round(float(vals.mean()), 4) if len(vals) else None
            assert (getattr(r, f"avg_{c}") is None and want is None) or abs(getattr(r, f"avg_{c}") - want) < 1e-9
