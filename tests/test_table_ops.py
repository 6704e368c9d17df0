import pytest
from pyspark.sql import functions as F

from featureworks.operators import table as TB
from featureworks.sources.vocabulary import save_vocabulary, vocabulary_from_lines, vocabulary_table


def test_drop_and_select_validate_names(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "a int, `b.c` double, d string")
    assert TB.drop_columns(df, ["a"]).columns == ["b.c", "d"]
    with pytest.raises(ValueError):
        TB.drop_columns(df, ["nope"])
    assert TB.select_columns(df, ["d", "b.c"]).columns == ["d", "b.c"]


def test_fill_drop_replace_constant_flag(spark):
    df = spark.createDataFrame([(None, None, "Naypyitaw", 41.0), ("k", 3, "Other", None)],
                               "kw string, n int, city string, age double")
    filled = TB.fill_missing(df, "", ["kw"]).collect()
    assert filled[0].kw == "" and filled[0].n is None
    assert TB.drop_missing(df, ["n"]).count() == 1
    assert [r.city for r in TB.replace_values(df, "city", {"Naypyitaw": "Naypyidaw"}).collect()] == ["Naypyidaw", "Other"]
    assert TB.with_constant(df, "tax", 5).first().tax == 5
    assert [r.f for r in TB.rule_flag(df, "f", F.col("age") >= 40).collect()] == [1, 0]


def test_vocabulary_round_trip(spark, tmp_path):
    lines = tmp_path / "vocab.txt"
    lines.write_text("[PAD]\nhello\n##lo\n")
    v = vocabulary_from_lines(spark, str(lines))
    assert sorted(v.collect()) == sorted([("[PAD]", 0), ("hello", 1), ("##lo", 2)])
    path = save_vocabulary(v, str(tmp_path / "v"))
    assert sorted(vocabulary_table(spark, path).collect()) == sorted(v.collect())
