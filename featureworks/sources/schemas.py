"""Declared schemas of the input tables.

Every job reads with one of these instead of inferring types, so a changed delivery fails
loudly at the scan instead of silently changing a column type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

PIXELS = 784  # 28 x 28 greyscale pixels per digit image
PIXEL_COLUMNS = [f"pixel{k}" for k in range(PIXELS)]

MARKET_SALES = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("tax_5pct", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("sale_time", T.StringType()),
    T.StructField("payment", T.StringType()),
    T.StructField("cogs", T.DoubleType()),
    T.StructField("gross_margin_pct", T.DoubleType()),
    T.StructField("gross_income", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STROKE_PATIENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("hypertension", T.IntegerType()),
    T.StructField("heart_disease", T.IntegerType()),
    T.StructField("ever_married", T.StringType()),
    T.StructField("work_type", T.StringType()),
    T.StructField("residence_type", T.StringType()),
    T.StructField("avg_glucose_level", T.DoubleType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("smoking_status", T.StringType()),
    T.StructField("stroke", T.IntegerType()),
])

POST_TEST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("text", T.StringType()),
])

POST_TRAIN = T.StructType(POST_TEST.fields + [T.StructField("target", T.IntegerType())])

DIGIT_TEST = T.StructType(
    [T.StructField("image_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in PIXEL_COLUMNS]
)

DIGIT_TRAIN = T.StructType(
    [T.StructField("image_id", T.LongType()), T.StructField("label", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in PIXEL_COLUMNS]
)

MODEL_SCORES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])

TRAIN_HISTORY = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("val_accuracy", T.DoubleType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

VERB_LEXICON = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

WORDPIECE_VOCAB = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("id", T.IntegerType()),
])

SCHEMAS = {
    "market_sales": MARKET_SALES,
    "stroke_patients": STROKE_PATIENTS,
    "post_train": POST_TRAIN,
    "post_test": POST_TEST,
    "digit_train": DIGIT_TRAIN,
    "digit_test": DIGIT_TEST,
    "model_scores": MODEL_SCORES,
    "train_history": TRAIN_HISTORY,
    "stop_words": STOP_WORDS,
    "verb_lexicon": VERB_LEXICON,
    "wordpiece_vocab": WORDPIECE_VOCAB,
}


def schema_of(table: str) -> T.StructType:
    """Declared schema of an input table."""
    return SCHEMAS[table]
