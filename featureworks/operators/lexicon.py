"""Stop-word removal and lemma lookup against lexicon tables.

A lexicon of bounded size (checked by counting it) is embedded in the plan as literals
and applied token by token with ``filter`` / ``transform``, so no row leaves
its partition. Lemmas are dealt into many small maps by the hash of their form, because Spark searches a
map from its start: a lookup takes the same time in a large lexicon as in a small one. A larger lexicon is joined instead: tokens are exploded with their
positions, joined to the lexicon, and regrouped per row in position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE_ENTRIES = 50_000  # lexicons up to this size are applied as literals
MAP_ENTRIES = 4  # forms in one of the small maps, on average


class Lexicon:
    """Stop words and ``form -> lemma`` pairs, inline when small enough."""

    def __init__(self, stop_words: DataFrame, verbs: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self.stop_words = stop_words.select(F.col("word")).where(F.col("word").isNotNull()).distinct()
        self.verbs = verbs.select("form", "lemma").where(F.col("form").isNotNull() & F.col("lemma").isNotNull())
        n_stop = self.stop_words.count()
        n_verb = self.verbs.count()
        self.inline = n_stop <= max_inline and n_verb <= max_inline
        if self.inline:
            stops = sorted(r.word for r in self.stop_words.collect())
            self._stop_list = stops  # an IN list becomes a hash-set lookup
            self._maps = max(1, n_verb // MAP_ENTRIES)
            pairs = sorted((r.at, r.form, r.lemma) for r in self.verbs.select(self._map_of("form").alias("at"), "form", "lemma").collect())
            maps: list[dict[str, str]] = [{} for _ in range(self._maps)]
            for at, form, lemma in pairs:
                maps[at].setdefault(form, lemma)
            self._lemmas = F.array(*[F.create_map(*[F.lit(x) for pair in m.items() for x in pair]).cast("map<string,string>") for m in maps])

    def _map_of(self, form: Column | str) -> Column:
        """Which of the small maps holds a form."""
        return F.pmod(F.xxhash64(form), F.lit(self._maps)).cast("int")

    def apply(self, df: DataFrame, tokens: str, key: str) -> DataFrame:
        """Replaces ``tokens`` with the tokens that are not stop words, each mapped to its
        lemma when it is a listed form (stop words go first, so a lemma may be one)."""
        if self.inline:
            kept = F.filter(F.col(tokens), lambda t: ~t.isin(*self._stop_list))
            lemmatized = F.transform(kept, lambda t: F.coalesce(F.try_element_at(F.get(self._lemmas, self._map_of(t)), t), t))
            return df.withColumn(tokens, lemmatized)
        return self._joined(df, tokens, key)

    def _joined(self, df: DataFrame, tokens: str, key: str) -> DataFrame:
        exploded = df.select(key, F.posexplode_outer(tokens).alias("__pos", "__tok"))
        stops = self.stop_words.select(F.col("word").alias("__tok"), F.lit(True).alias("__stop"))
        lemmas = self.verbs.groupBy(F.col("form").alias("__tok")).agg(F.min("lemma").alias("__lemma"))
        marked = exploded.join(stops, "__tok", "left").join(lemmas, "__tok", "left")
        kept = marked.where(F.col("__tok").isNotNull() & F.col("__stop").isNull())
        regrouped = kept.groupBy(key).agg(
            F.array_sort(F.collect_list(F.struct("__pos", F.coalesce("__lemma", "__tok").alias("t")))).alias("__l"))
        rebuilt = regrouped.select(key, F.transform("__l", lambda s: s["t"]).alias("__new"))
        out = df.join(rebuilt, key, "left").withColumn(
            tokens, F.coalesce(F.col("__new"), F.array().cast("array<string>")))
        return out.drop("__new")


def clean_tokens(text: Column) -> Column:
    """Tokens of a normalised text, before lexicon steps."""
    from featureworks.functions.text import normalize_text, split_words
    return split_words(normalize_text(text))
