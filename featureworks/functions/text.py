"""Text cleaning and statistics of short posts, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters: ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCTUATION = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""
# A run of characters that are not white space; U+001C..U+001F count as white space too.
WORD = r"(?U)[^\s\x{1C}-\x{1F}]+"
# '#' or full-width '＃' followed by word characters (letters, digits, marks, underscore),
# not preceded by a word character; the same with '@' / '＠' for mentions.
HASHTAG = r"(?U)(?<!\w)[#＃](\w+)"
MENTION = r"(?U)(?<!\w)[@＠](\w+)"
# Question marks: ASCII, inverted, Arabic and full-width.
QUESTION_MARKS = "[?¿؟？]"
SEP = "[SEP]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_keyword(col: Column | str) -> Column:
    """Each literal ``%20`` becomes a space (nothing else is decoded); null becomes ''."""
    return F.coalesce(F.replace(_c(col), F.lit("%20"), F.lit(" ")), F.lit(""))


def normalize_text(col: Column | str) -> Column:
    """Null as '', ASCII punctuation deleted, then lower-cased with full Unicode mapping."""
    return F.lower(F.regexp_replace(F.coalesce(_c(col), F.lit("")), ASCII_PUNCTUATION, ""))


def split_words(col: Column | str) -> Column:
    """Tokens separated by runs of Unicode white space; '' gives an empty list."""
    return F.regexp_extract_all(_c(col), F.lit(WORD), 0)


def join_words(tokens: Column | str) -> Column:
    return F.array_join(_c(tokens), " ")


def char_count(text: Column | str) -> Column:
    """Code points."""
    return F.length(_c(text)).cast("int")


def word_count(tokens: Column | str) -> Column:
    return F.size(_c(tokens)).cast("int")


def unique_word_count(tokens: Column | str) -> Column:
    return F.size(F.array_distinct(_c(tokens))).cast("int")


def chars_per_word(chars: Column | str, words: Column | str) -> Column:
    """Characters (spaces included) per word; null when there are no words."""
    return F.when(_c(words) > 0, _c(chars) / _c(words))


def hashtag_count(raw: Column | str) -> Column:
    return F.regexp_count(F.coalesce(_c(raw), F.lit("")), F.lit(HASHTAG)).cast("int")


def hashtags(raw: Column | str) -> Column:
    """Tags (the text after the sign), lower-cased, in order of appearance."""
    return F.transform(F.regexp_extract_all(F.coalesce(_c(raw), F.lit("")), F.lit(HASHTAG), 1), lambda t: F.lower(t))


def mention_count(raw: Column | str) -> Column:
    """@handles, not counting e-mail addresses (the sign follows a word character there)."""
    return F.regexp_count(F.coalesce(_c(raw), F.lit("")), F.lit(MENTION)).cast("int")


def question_count(raw: Column | str) -> Column:
    return F.regexp_count(F.coalesce(_c(raw), F.lit("")), F.lit(QUESTION_MARKS)).cast("int")


def url_count(tokens: Column | str) -> Column:
    """Tokens starting with ``http`` (case-sensitive)."""
    return F.size(F.filter(_c(tokens), lambda t: t.startswith("http"))).cast("int")


def model_input(keyword: Column | str, text: Column | str) -> Column:
    """``keyword + '[SEP]' + text`` with no spaces added."""
    return F.concat(_c(keyword), F.lit(SEP), _c(text))
