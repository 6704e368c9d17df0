"""Short-post text jobs over ``post_train`` (labelled) and ``post_test`` (unlabelled).

Cleaning: ASCII punctuation is deleted, text is lower-cased, split on
white space, stop words are dropped (after punctuation, so ``don't`` survives as
``dont`` unless listed), listed verb forms become their lemma, and tokens are joined with
single spaces. Statistics are measured on cleaned text, except hashtags, mentions and
question marks, which cleaning would erase and are counted on the raw text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions import text as TX
from featureworks.functions.rounding import exact, round_half_even
from featureworks.operators import metrics as MT
from featureworks.operators.inference import (load_subword_bayes, predictor_from_file, score_batches,
                                              subword_bayes_predictor)
from featureworks.operators.lexicon import Lexicon, clean_tokens
from featureworks.operators.record_files import read_record_files, write_record_files
from featureworks.operators.sampling import exact_holdout, ranked_by_key, shuffled_passes
from featureworks.operators.subword_learning import learn_vocabulary
from featureworks.operators.table import fill_missing
from featureworks.operators.wordpiece import MAX_LEN, WordPieceEncoder
from featureworks.session import materialize, run_folder, stored
from featureworks.sources.tables import read_table, write_table
from featureworks.sources.vocabulary import save_vocabulary

HOLDOUT_SEED = 52
TEST_SHARE = 0.2
BATCH = 16  # posts per training step
STEPS = 200  # steps per epoch
EPOCHS = 10
BATCH_SEED = 16  # seed of the shuffled training passes


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "verb_lexicon"))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both post tables with ``side`` ('train' / 'test'); ``target`` is null for test."""
    train = read_table(spark, data_dir, "post_train").withColumn("side", F.lit("train"))
    test = (read_table(spark, data_dir, "post_test").withColumn("target", F.lit(None).cast("int"))
            .withColumn("side", F.lit("test")))
    return train.unionByName(test)


def cleaned(df: DataFrame, lex: Lexicon) -> DataFrame:
    """Adds ``tokens`` (after stop words and lemmas) and ``clean_text``."""
    with_tokens = df.withColumn("tokens", clean_tokens(F.col("text")))
    return lex.apply(with_tokens, "tokens", "id").withColumn("clean_text", TX.join_words("tokens"))


def text_features(df: DataFrame, lex: Lexicon) -> DataFrame:
    """Cleaned keyword and text plus the eight text statistics of each post."""
    return measured(cleaned(df, lex))


def measured(c: DataFrame, *more: Column) -> DataFrame:
    """Features of cleaned posts, with ``more`` columns at the end."""
    c = c.withColumn("chars", TX.char_count("clean_text")).withColumn("words", TX.word_count("tokens"))
    return c.select(
        "id", "side", TX.clean_keyword("keyword").alias("keyword"), F.col("clean_text").alias("text"), "target",
        "chars", "words", TX.unique_word_count("tokens").alias("unique_words"),
        TX.chars_per_word("chars", "words").alias("word_length"),
        TX.hashtag_count("text").alias("hashtag"), TX.mention_count("text").alias("mention"),
        TX.question_count("text").alias("question"), TX.url_count("tokens").alias("url"),
        *more)


def post_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_features(posts(spark, data_dir), lexicon(spark, data_dir))


def post_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cleaned(posts(spark, data_dir), lexicon(spark, data_dir))
    return c.select("id", "side", F.col("clean_text").alias("text"), "tokens")


def post_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cleaned(posts(spark, data_dir), lexicon(spark, data_dir))
    kw = TX.clean_keyword("keyword")
    return c.select("id", "side", kw.alias("keyword"), F.coalesce("location", F.lit("")).alias("location"),
                    TX.model_input(kw, F.col("clean_text")).alias("inputs"), "target")


def post_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts shared by two or more labelled posts (grouped with map-side combine,
    so a text repeated across a third of the table is still cheap)."""
    train = read_table(spark, data_dir, "post_train")
    c = cleaned(train, lexicon(spark, data_dir)).where(F.col("clean_text") != "")
    g = c.groupBy(F.col("clean_text").alias("text")).agg(
        F.count(F.lit(1)).cast("long").alias("posts"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.min("id").alias("min_id"),
    ).where(F.col("posts") >= 2)
    return g.select("text", "posts", "positives",
                    ((F.col("positives") > 0) & (F.col("positives") < F.col("posts"))).alias("conflicting"), "min_id")


def uses(values: Column) -> Column:
    """The elements of an array in sorted order, each with ``first``: whether it is the first of
    its value. Counting these counts posts without bringing the words of a post together."""
    return F.transform(values, lambda v, i: F.struct(v.alias("value"), ((i == 0) | (F.get(values, i - 1) != v)).alias("first")))


def post_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag usage over both tables, and how many tagged labelled posts are emergencies."""
    tagged = posts(spark, data_dir).select("side", "target", F.sort_array(TX.hashtags("text")).alias("tags"))
    labelled = F.col("first") & (F.col("side") == "train")
    return tagged.select("side", "target", F.inline(uses(F.col("tags")))).groupBy(F.col("value").alias("tag")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("first")).alias("posts"),
        F.count_if(labelled).alias("labelled"), F.count_if(labelled & (F.col("target") == 1)).alias("positive"))


def location_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: posts, those whose location names something (it holds a letter), and how
    many different places they name, whatever the case and spacing."""
    words = TX.split_words(F.lower(F.coalesce("location", F.lit(""))))
    place = F.when(F.col("location").rlike(r"\p{L}"), TX.join_words(words))
    by_place = posts(spark, data_dir).groupBy(TX.clean_keyword("keyword").alias("keyword"), place.alias("place")).agg(
        F.count(F.lit(1)).alias("n"))
    sums = by_place.groupBy("keyword").agg(
        F.sum("n").alias("posts"), F.coalesce(F.sum(F.when(F.col("place").isNotNull(), F.col("n"))), F.lit(0)).alias("usable"),
        F.count("place").alias("places"))
    return sums.select("keyword", "posts", "usable", (F.col("usable") / F.col("posts")).alias("usable_share"), "places")


def post_keyword_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "post_train")
    g = train.groupBy(TX.clean_keyword("keyword").alias("keyword")).agg(
        F.count(F.lit(1)).cast("long").alias("posts"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("long").alias("positives"))
    return g.withColumn("rate", round_half_even(F.col("positives") / F.col("posts"), 4))


STAT_COLUMNS = ["chars", "words", "unique_words", "word_length", "hashtag", "mention", "question", "url"]


def post_statistics_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    f = post_text_features(spark, data_dir)
    names = {"chars": "avg_chars", "words": "avg_words", "unique_words": "avg_unique_words",
             "word_length": "avg_word_length", "hashtag": "avg_hashtag", "mention": "avg_mention",
             "question": "avg_question", "url": "avg_url"}
    return f.groupBy("side", "target").agg(
        F.count(F.lit(1)).cast("long").alias("posts"),
        *[round_half_even(F.avg(c), 4).alias(names[c]) for c in STAT_COLUMNS])


def post_vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences and a sketch estimate of distinct cleaned tokens per table."""
    c = cleaned(posts(spark, data_dir), lexicon(spark, data_dir))
    c = c.withColumn("source", F.when(F.col("side") == "train", "post_train").otherwise("post_test"))
    counts = c.groupBy("source").agg(F.sum(F.size("tokens")).cast("long").alias("tokens"))
    distinct = (c.select("source", F.explode("tokens").alias("t")).groupBy("source")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("t", 14)).cast("long").alias("distinct_tokens")))
    return counts.join(distinct, "source", "left").select(
        "source", "tokens", F.coalesce("distinct_tokens", F.lit(0)).cast("long").alias("distinct_tokens"))


def post_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cleaned(read_table(spark, data_dir, "post_train"), lexicon(spark, data_dir))
    return word_counts(c).withColumnRenamed("value", "token")


def word_counts(c: DataFrame) -> DataFrame:
    """Occurrences of each token of cleaned posts, and posts that hold it, by ``target``."""
    return (c.select("target", F.sort_array("tokens").alias("tokens")).select("target", F.inline(uses(F.col("tokens"))))
            .groupBy("target", "value").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("first")).alias("posts")))


# ---------------------------------------------------------------------------------------
# Split, batches, encoding
# ---------------------------------------------------------------------------------------

def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, side)`` with exactly ceil(0.2 n) labelled posts on the 'test' side."""
    ids = read_table(spark, data_dir, "post_train").select("id")
    return exact_holdout(ids, "id", HOLDOUT_SEED, TEST_SHARE)


def post_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout(spark, data_dir).select("id", "side")


def grouped_holdout(c: DataFrame, share: float = TEST_SHARE, seed: int = HOLDOUT_SEED) -> DataFrame:
    """``id``, ``group_id`` and ``side`` of cleaned posts, with equal cleaned texts on one side.

    ``group_id`` is the smallest id with that text; posts without any text left are one group. Groups go to
    the test side in a seeded random order until it holds ``share`` of the posts.
    """
    texts = c.select("id", F.sha2(F.coalesce("clean_text", F.lit("")), 256).alias("text_key"))
    groups = texts.groupBy("text_key").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("posts"))
    sides = exact_holdout(stored(groups), "group_id", seed, share, size="posts")
    return texts.join(sides, "text_key").select("id", "group_id", "side")


def grouped_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a fifth of the labelled posts so that no text stands on both sides."""
    return grouped_holdout(cleaned(read_table(spark, data_dir, "post_train"), lexicon(spark, data_dir)))


def training_layout(sides: DataFrame, batch: int = BATCH, steps: int = STEPS, epochs: int = EPOCHS,
                    seed: int = BATCH_SEED, train: str = "train", held: str = "test") -> DataFrame:
    """Training slots over repeated shuffled passes, plus validation slots in id order."""
    positions = epochs * steps * batch
    laid = shuffled_passes(sides.where(F.col("side") == train).select("id"), "id", seed, positions)
    per_epoch = steps * batch
    tr = laid.select(
        F.lit("train").alias("side"),
        (F.floor(F.col("position") / per_epoch) + 1).cast("int").alias("epoch"),
        (F.floor((F.col("position") % per_epoch) / batch) + 1).cast("int").alias("step"),
        (F.col("position") % batch + 1).cast("int").alias("slot"),
        "id")
    valid = ranked_by_key(sides.where(F.col("side") == held).select("id"), "id")
    va = valid.select(F.lit("valid").alias("side"), F.lit(0).alias("epoch"),
                      (F.floor((F.col("rank") - 1) / batch) + 1).cast("int").alias("step"),
                      ((F.col("rank") - 1) % batch + 1).cast("int").alias("slot"), "id")
    return tr.unionByName(va)


def post_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_layout(holdout(spark, data_dir))


def encode_posts(df: DataFrame, encoder: WordPieceEncoder, text_col: str = "clean_text") -> DataFrame:
    encoded = encoder.encode(df, ["id", "side"], text_col, limit=MAX_LEN - 2)
    ids, mask, types = encoder.model_inputs(F.col("ids"))
    return encoded.select("id", "side", ids.alias("input_ids"), mask.alias("attention_mask"), types.alias("token_type_ids"))


def post_wordpiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 subword ids, mask and segment ids per post; the vocabulary is saved beside it."""
    vocab = read_table(spark, data_dir, "wordpiece_vocab")
    encoder = WordPieceEncoder(vocab)
    out = run_folder(spark, "post_wordpiece_encoding")
    save_vocabulary(vocab, os.path.join(out, "vocabulary"))
    encoded = encode_posts(cleaned(posts(spark, data_dir), lexicon(spark, data_dir)), encoder)
    write_table(encoded, os.path.join(out, "encoded"))
    return spark.read.parquet(os.path.join(out, "encoded"))


def learned_vocabulary(spark: SparkSession, data_dir: str, merges: int = 1000) -> DataFrame:
    """A subword vocabulary learned from the cleaned posts of both tables.

    It is saved as a table that the subword encoder takes in place of the given vocabulary.
    """
    texts = cleaned(posts(spark, data_dir), lexicon(spark, data_dir))
    path = os.path.join(run_folder(spark, "post_learned_vocabulary"), "vocabulary")
    write_table(learn_vocabulary(texts, "clean_text", merges), path)
    return spark.read.parquet(path)


def training_files(spark: SparkSession, data_dir: str, trainers: int = 4) -> DataFrame:
    """Write the training layout with encoded posts and labels as record files, one shard per trainer.

    Steps are dealt to the trainers in turn. Every post is encoded once, however often it is drawn. The
    result is read back from the files.
    """
    train = read_table(spark, data_dir, "post_train")
    encoder = WordPieceEncoder(read_table(spark, data_dir, "wordpiece_vocab"))
    encoded = encode_posts(cleaned(train.withColumn("side", F.lit("train")), lexicon(spark, data_dir)), encoder)
    inputs = ["input_ids", "attention_mask", "token_type_ids"]
    posts_by_id = stored(encoded.select("id", *inputs).join(train.select("id", "target"), "id"))
    sides = materialize(holdout(spark, data_dir))
    shard = ((F.col("step") - 1) % trainers + 1).alias("shard")
    order = ["epoch", "step", "slot"]
    records = training_layout(sides).select("side", shard, *order, "id").join(posts_by_id, "id")
    rows = EPOCHS * STEPS * BATCH + sides.where(F.col("side") == "test").count()
    path = os.path.join(run_folder(spark, "post_training_files"), "records")
    write_record_files(records, path, ["side", "shard"], order, rows)
    return read_record_files(spark, path, ["side", "shard", *order, "id", "target", *inputs]).select(
        "side", "shard", "file", "position", *order, "id", "target", *inputs)


# ---------------------------------------------------------------------------------------
# Classifier
# ---------------------------------------------------------------------------------------

HASH_FEATURES = 1 << 18


def text_pipeline(weight_col: str | None = None) -> Pipeline:
    """Hashed binary token presence and multinomial naive Bayes on cleaned tokens.

    Hashing needs no vocabulary on the driver, and naive Bayes trains in one aggregation
    pass, which on short posts beats a regularised linear model fitted on few examples.
    """
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    if weight_col:
        nb = nb.setWeightCol(weight_col)
    return Pipeline(stages=[HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
                            nb])


def labelled_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "post_train")
    return with_split(cleaned(train, lexicon(spark, data_dir)))


def with_split(train: DataFrame) -> DataFrame:
    """Labelled posts with their holdout side as ``split`` and the ``label`` to learn."""
    split = exact_holdout(train.drop("side"), "id", HOLDOUT_SEED, TEST_SHARE)
    return split.withColumnRenamed("side", "split").withColumn("label", F.col("target").cast("double"))


def score_posts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select("id", "target", p.alias("p_target"), F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


def post_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 'train' side, save the model, score the held-out posts."""
    rows = labelled_sides(spark, data_dir)
    model = text_pipeline().fit(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(os.path.join(run_folder(spark, "post_text_classifier"), "model"))
    return score_posts(model, rows.where(F.col("split") == "test"))


def _mean_log_loss_and_accuracy(model: PipelineModel, rows: DataFrame) -> tuple[float, float]:
    s = model.transform(rows).select("label", "prediction", vector_to_array("probability").alias("probability"))
    s = s.withColumn("label", F.col("label").cast("int")).withColumn("g", F.lit(1))
    ce = MT.cross_entropy(s, ["g"], digits=None).first()
    acc = MT.accuracy(s, ["g"], digits=None).first()
    return float(ce.cross_entropy), float(acc.accuracy)


def disaster_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text job end to end: features and model inputs written for both tables, encoded ids written,
    80/20 holdout, the 10 x 200 x 16 training layout, a classifier trained epoch by epoch on
    the slots laid out so far (each post weighted by how often it was drawn), the per-epoch
    history on that epoch's training steps and on the whole validation side, and its best
    metrics."""
    from featureworks.operators.metrics import best_metrics

    out = run_folder(spark, "disaster_text_classifier")
    lex = lexicon(spark, data_dir)
    # Features, ids and every epoch read the cleaned posts.
    all_posts = materialize(cleaned(fill_missing(posts(spark, data_dir), "", ["keyword", "location"]), lex))
    inputs = TX.model_input(TX.clean_keyword("keyword"), F.col("clean_text")).alias("inputs")
    write_table(measured(all_posts, F.col("location"), inputs), os.path.join(out, "features"))
    encoder = WordPieceEncoder(read_table(spark, data_dir, "wordpiece_vocab"))
    write_table(encode_posts(all_posts, encoder), os.path.join(out, "encoded"))

    rows = with_split(all_posts.where(F.col("side") == "train"))
    layout = training_layout(rows.select("id", F.col("split").alias("side")))
    layout = materialize(layout.where(F.col("side") == "train").select("id", "epoch"))
    train_rows = rows.where(F.col("split") == "train")
    valid_rows = rows.where(F.col("split") == "test")
    history = []
    draws = layout.groupBy("id", "epoch").agg(F.count(F.lit(1)).alias("draws"))
    for epoch in range(1, EPOCHS + 1):
        # The model after epoch e has seen every training slot of epochs 1..e.
        seen = (draws.where(F.col("epoch") <= epoch).groupBy("id").agg(F.sum("draws").cast("double").alias("weight")))
        model = text_pipeline(weight_col="weight").fit(seen.join(train_rows, "id", "inner"))
        steps = layout.where(F.col("epoch") == epoch).select("id")
        loss, acc = _mean_log_loss_and_accuracy(model, steps.join(rows, "id", "inner"))
        val_loss, val_acc = _mean_log_loss_and_accuracy(model, valid_rows)
        history.append((epoch, loss, acc, val_loss, val_acc))
    model.write().overwrite().save(os.path.join(out, "model"))
    hist = spark.createDataFrame(history, "epoch int, loss double, accuracy double, val_loss double, val_accuracy double")
    write_table(hist, os.path.join(out, "history"))
    write_table(best_metrics(hist.withColumn("run_id", F.lit("text"))), os.path.join(out, "best_metrics"))
    return spark.read.parquet(os.path.join(out, "history"))


def fit_word_weights(labelled: DataFrame, path: str) -> None:
    """Fit a word-weight model (naive Bayes with one added count) on cleaned posts and save it.

    ``words`` holds the weight of each token, ``bias`` one row with the score of an empty post.
    """
    labelled = labelled.where(F.col("target").isin(0, 1))
    counts = materialize(word_counts(labelled).groupBy("value").pivot("target", [0, 1]).agg(F.sum("occurrences")).fillna(0))
    sizes = counts.agg(F.coalesce(F.sum("0"), F.lit(0)).alias("other"), F.coalesce(F.sum("1"), F.lit(0)).alias("target"),
                       F.count(F.lit(1)).alias("distinct")).first()
    share = lambda c, size: F.log((F.col(c) + 1) / F.lit(float(size + sizes.distinct)))
    write_table(counts.select(F.col("value").alias("token"), (share("1", sizes.target) - share("0", sizes.other)).alias("weight")),
                os.path.join(path, "words"))
    n = labelled.agg(F.count_if(F.col("target") == 1).alias("target"), F.count_if(F.col("target") == 0).alias("other"))
    bias = (F.when((F.col("target") > 0) & (F.col("other") > 0), F.log(F.col("target") / F.col("other")))
            .otherwise(F.when(F.col("target") > 0, math.inf).when(F.col("other") > 0, -math.inf).otherwise(0.0)))
    write_table(n.select(bias.alias("bias")), os.path.join(path, "bias"))


def score_with_word_weights(c: DataFrame, path: str) -> DataFrame:
    """Cleaned posts scored with the word-weight model saved at ``path``. Unknown tokens are
    ignored. Weights are summed as exact decimals, so a score is the same in every run."""
    spark = c.sparkSession
    bias = spark.read.parquet(os.path.join(path, "bias")).first().bias
    sums = (c.select("id", F.explode("tokens").alias("token")).join(spark.read.parquet(os.path.join(path, "words")), "token")
            .groupBy("id").agg(F.count(F.lit(1)).alias("known_words"), F.sum(exact("weight")).cast("double").alias("s")))
    p = 1 / (1 + F.exp(-(F.lit(bias) + F.coalesce("s", F.lit(0.0)))))
    return c.select("id").join(sums, "id", "left").select(
        "id", F.coalesce("known_words", F.lit(0)).alias("known_words"), p.alias("p_target"),
        F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


def saved_model_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every unlabelled post scored with the saved word-weight model at ``model_path``. Without a
    path, one is first fitted on all labelled posts and saved."""
    lex = lexicon(spark, data_dir)
    if model_path is None:
        model_path = os.path.join(run_folder(spark, "post_saved_model_scoring"), "model")
        fit_word_weights(cleaned(read_table(spark, data_dir, "post_train"), lex), model_path)
    return score_with_word_weights(cleaned(read_table(spark, data_dir, "post_test"), lex), model_path)


def train_subword_bayes(encoded: DataFrame, vocab_size: int, specials: list[int]) -> tuple:
    """A multinomial naive Bayes over subword ids (special and padding positions left out),
    returned as ``(log_prior, log_likelihood[class, vocab id])`` NumPy arrays."""
    import numpy as np
    from pyspark.ml.feature import CountVectorizer

    words = F.filter(F.transform(F.arrays_zip("input_ids", "attention_mask"),
                                 lambda z: F.when((z["attention_mask"] == 1) & ~z["input_ids"].isin(*specials),
                                                  z["input_ids"].cast("string"))), lambda w: w.isNotNull())
    rows = encoded.withColumn("words", words).withColumn("label", F.col("target").cast("double"))
    cv = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocab_size, minDF=1.0).fit(rows)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0).fit(
        cv.transform(rows))
    theta = nb.theta.toArray()
    log_like = np.zeros((theta.shape[0], vocab_size))
    for j, token_id in enumerate(cv.vocabulary):
        log_like[:, int(token_id)] = theta[:, j]
    return nb.pi.toArray(), log_like


def post_batch_inference(spark: SparkSession, data_dir: str, model: tuple | str | None = None,
                         load: Callable = load_subword_bayes) -> DataFrame:
    """Apply a trained subword text model to every unlabelled post with batched Arrow
    inference on the 25-id encodings.

    ``model`` is the path of a model file, which ``load`` turns into a function of ids and mask, or the arrays
    of a naive Bayes over subword ids. Without it, such arrays are first trained on the labelled posts."""

    vocab = read_table(spark, data_dir, "wordpiece_vocab")
    encoder = WordPieceEncoder(vocab)
    encoded = encode_posts(cleaned(posts(spark, data_dir), lexicon(spark, data_dir)), encoder)
    if model is None:
        train = encoded.where(F.col("side") == "train").join(
            read_table(spark, data_dir, "post_train").select("id", "target"), "id", "inner")
        size = vocab.agg(F.max("id")).first()[0] + 1
        model = train_subword_bayes(train, size, [encoder.cls, encoder.sep, encoder.pad])
    if isinstance(model, str):
        predictor = predictor_from_file(spark, model, load)
    else:
        predictor = subword_bayes_predictor(spark.sparkContext.broadcast(model))
    test = encoded.where(F.col("side") == "test")
    p = score_batches(predictor, [F.col("input_ids"), F.col("attention_mask")], [MAX_LEN, MAX_LEN])
    return test.select("id", p.alias("p_target")).withColumn(
        "prediction", F.when(F.col("p_target") > 0.5, 1).otherwise(0))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

def _hash_sql(seed_and_keys: str) -> str:
    return f"('0x' || substr(md5({seed_and_keys}), 1, 8))::BIGINT"


_HOLDOUT_SQL = f"""r AS (SELECT id, row_number() OVER (ORDER BY {_hash_sql(f"'{HOLDOUT_SEED}:' || id::VARCHAR")}, id) AS rk,
             count(*) OVER () AS n FROM post_train),
h AS (SELECT id, CASE WHEN rk <= ceil(n * {TEST_SHARE}) THEN 'test' ELSE 'train' END AS side FROM r)"""

POST_HOLDOUT_SPLIT_SQL = f"WITH {_HOLDOUT_SQL}\nSELECT id, side FROM h"

POST_TRAINING_BATCHES_SQL = f"""
WITH {_HOLDOUT_SQL},
t AS (SELECT id FROM h WHERE side = 'train'),
n AS (SELECT count(*) AS t FROM t),
p AS (SELECT range AS pass FROM range(0, (SELECT ceil({EPOCHS * STEPS * BATCH} / t)::BIGINT FROM n))),
e AS (SELECT t.id, p.pass FROM t CROSS JOIN p),
ranked AS (SELECT id, pass, row_number() OVER (PARTITION BY pass ORDER BY
        {_hash_sql(f"'{BATCH_SEED}:' || pass::VARCHAR || ':' || id::VARCHAR")}, id) AS rk FROM e),
pos AS (SELECT id, pass * (SELECT t FROM n) + rk - 1 AS position FROM ranked),
tr AS (SELECT 'train' AS side, (position // {STEPS * BATCH} + 1)::INTEGER AS epoch,
              ((position % {STEPS * BATCH}) // {BATCH} + 1)::INTEGER AS step,
              (position % {BATCH} + 1)::INTEGER AS slot, id FROM pos WHERE position < {EPOCHS * STEPS * BATCH}),
v AS (SELECT id, row_number() OVER (ORDER BY id) AS rk FROM h WHERE side = 'test')
SELECT * FROM tr
UNION ALL
SELECT 'valid', 0, ((rk - 1) // {BATCH} + 1)::INTEGER, ((rk - 1) % {BATCH} + 1)::INTEGER, id FROM v
"""

POST_KEYWORD_TARGET_RATE_SQL = """
SELECT coalesce(replace(keyword, '%20', ' '), '') AS keyword, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE target = 1)::BIGINT AS positives,
       round_even(count(*) FILTER (WHERE target = 1) / count(*) * 10000, 0) / 10000 AS rate
FROM post_train GROUP BY 1
"""
