"""Benchmark questions in training texts, also with other numbers, names or units.

Texts and questions are turned into templates word by word: numbers, capitalised words and
units after a number become typed slots. A second template keeps names as lower-case words, so
that copies in other letter case are found too. Windows of both are looked up by hash. A
question counts as found if enough of its windows occur in a text and its slots are filled
consistently: wherever the question repeats a value, the text repeats one too. Each window is compared
where it was found, so words may have been added in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.storage import table, written

NUMBER, NAME, UNIT = "#", "@", "%"
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal s sec secs seconds min mins minutes h hr hrs hours "
         "days weeks months years percent dollars euros pounds cents usd eur gbp w kw v a hz khz mhz ghz kb mb gb tb").split()


def plain_words(text: Column) -> Column:
    """Letters and digits of ``text``, other characters as single spaces; null is empty."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", " "))


def template(words: Column) -> Column:
    """``words`` with slots, word for word."""
    slots = F.regexp_replace(words, r"(?<!\S)\p{N}\S*", NUMBER)
    slots = F.regexp_replace(slots, rf"(?<={NUMBER} )(?:{'|'.join(UNITS)})(?!\S)", UNIT)
    return F.regexp_replace(slots, r"(?<!\S)\p{Lu}\S*", NAME)


def windows(template_words: Column, width: int) -> Column:
    """Hash of each window of ``width`` words; a shorter text is one window."""
    last = F.greatest(F.size(template_words) - width, F.lit(0))
    following = lambda i: [F.get(template_words, i + k) for k in range(1, width)]
    return F.transform(template_words, lambda w, i: F.when(i <= last, F.xxhash64(w, *following(i))))


def templates(text: Column) -> list[Column]:
    """Template words of a text: ``slots`` with names as slots, ``plain`` with lower-case names."""
    words = plain_words(text)
    return [F.split(template(words), " ").alias("slots"), F.split(template(F.lower(words)), " ").alias("plain")]


def exact_words(text: Column) -> Column:
    """Lower-case words of a text, numbers included."""
    return F.split(F.lower(plain_words(text)), " ")


def item_windows(items: DataFrame, width: int, min_words: int) -> DataFrame:
    """Windows of the questions that hold at least ``min_words`` words beside slots.

    A question without such a window has those of its exact words, marked ``verbatim``. ``length``
    is the number of words in a window.
    """
    items = items.where(F.col("item_id").isNotNull())
    literal = F.size(F.filter(F.slice(F.col("words"), F.col("item_at") + 1, F.lit(width)),
                              lambda w: ~w.isin(NUMBER, NAME, UNIT, "")))
    cut = lambda rows: (rows.select("item_id", "words", F.posexplode(windows(F.col("words"), width)).alias("item_at", "window"))
                        .where(F.col("window").isNotNull()))
    columns = ["item_id", "item_at", "window", F.least(F.size("words"), F.lit(width)).alias("length")]
    usable = (cut(items.select("item_id", F.explode(F.array(*templates(F.col("text")))).alias("words")))
              .where(literal >= F.least(F.lit(min_words), F.size("words"))).select(*columns, F.lit(False).alias("verbatim")))
    others = items.join(usable.select("item_id").distinct(), "item_id", "left_anti")
    verbatim = (cut(others.select("item_id", exact_words(F.col("text")).alias("words")))
                .where(F.col("words")[0] != "").select(*columns, F.lit(True).alias("verbatim")))
    return usable.unionByName(verbatim).distinct()


def text_windows(docs: DataFrame, width: int, others: list[tuple[int, bool]]) -> DataFrame:
    """Every window of the texts with its place: ``doc_id``, ``at`` and ``window``.

    Beside windows of ``width`` template words there are those of ``others``, pairs of a length
    and whether exact words count.
    """
    distinct = lambda s, p: F.when(s == p, F.array(s)).otherwise(F.array(s, p))
    exact = [exact_words(F.col("text")).alias("exact")] if any(verbatim for _, verbatim in others) else []
    hashes = F.zip_with(windows(F.col("slots"), width), windows(F.col("plain"), width), distinct)
    for length, verbatim in others:
        hashes = F.zip_with(hashes, windows(F.col("exact" if verbatim else "plain"), length), F.array_append)
        if not verbatim:
            hashes = F.zip_with(hashes, windows(F.col("slots"), length), F.array_append)
    return (docs.where(F.col("doc_id").isNotNull()).select("doc_id", *templates(F.col("text")), *exact)
            .select("doc_id", F.posexplode(hashes).alias("at", "hashes"))
            .select("doc_id", "at", F.explode("hashes").alias("window")))


def contaminated(docs: DataFrame, items: DataFrame, width: int = 5, min_words: int = 3,
                 min_share: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items whose question the document holds.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Columns:
    ``doc_id``, ``item_id``, ``share`` (of the item's windows found) and ``exact`` (all slots
    hold the item's own values, in any letter case). At least ``min_share`` of an item's windows
    must be found. Every place of a document where they are is checked, and one that fits is enough.
    Items with too few words beside slots, such as sums, must stand in a text with their exact
    words and numbers. An item of one word only matches texts of one word. Null and empty texts
    and rows without an id match nothing; repeated rows give one pair. Either table may be empty.
    """
    wanted = written(item_windows(items, width, min_words), "item-windows")
    sizes = wanted.groupBy("item_id").agg(
        F.countDistinct("item_at").alias("windows"), F.when(F.first("verbatim"), 1.0).otherwise(min_share).alias("least"))
    special = wanted.where((F.col("length") > 1) & (F.col("verbatim") | (F.col("length") < width)))
    others = sorted((r.length, r.verbatim) for r in special.select("length", "verbatim").distinct().collect())
    matches = (text_windows(docs, width, others).join(wanted, "window")
               .select("doc_id", "item_id", "item_at", "length", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    return _consistent(written(_places(written(matches, "item-matches"), sizes), "item-places"), docs, items)


def _places(matches: DataFrame, sizes: DataFrame) -> DataFrame:
    """Where in a document an item may stand: the places of its windows, ``found``, and their ``share``.

    A copy word for word has all of its windows at one ``shift`` between their words. Words added or left out
    spread them over several. So each shift is completed with the nearest places of the other windows, up to
    an item's length away. For windows further apart, all of the document is one more place, in which a window
    that was found several times stands at the shift with most others.
    """
    pair = ["doc_id", "item_id"]
    enough = F.col("share") >= F.col("least")
    likely = matches.join(sizes, "item_id").groupBy(*pair).agg(
        (F.countDistinct("item_at") / F.first("windows")).alias("share"), F.first("least").alias("least")).where(enough)
    matches = matches.join(likely.select(*pair), pair).join(sizes, "item_id")
    area = F.floor(F.col("shift") / F.col("windows"))
    shifts = matches.groupBy(*pair, "shift", area.alias("area")).agg(F.count("*").alias("n"))
    around = F.explode(F.array(area - 1, area, area + 1)).alias("area")
    away = F.abs(F.col("shift") - F.col("anchor"))
    nearest = (matches.select("*", around).join(shifts.select(*pair, "area", F.col("shift").alias("anchor")), [*pair, "area"])
               .where(away <= F.col("windows")).withColumn("rank", -away))
    anywhere = matches.join(shifts.drop("area"), [*pair, "shift"]).withColumn("anchor", F.lit(None).cast("long")).withColumnRenamed("n", "rank")
    columns = [*pair, "anchor", "item_at", "windows", "least", "rank", "shift", "length"]
    placed = (nearest.select(*columns).unionByName(anywhere.select(*columns))
              .groupBy(*pair, "anchor", "item_at", "windows", "least").agg(F.max(F.struct("rank", "shift", "length")).alias("best")))
    found = F.sort_array(F.collect_list(F.struct("item_at", "best.shift", "best.length")))
    return (placed.groupBy(*pair, "anchor", "windows", "least").agg((F.count("*") / F.col("windows")).alias("share"), found.alias("found"))
            .where(enough).groupBy(*pair, "found").agg(F.max("share").alias("share")))


def _consistent(places: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs with a place where the slots of the windows found are filled consistently."""
    split = lambda side: [F.split(plain_words(F.col("text")), " ").alias(f"{side}_words"),
                          F.split(template(plain_words(F.col("text"))), " ").alias(f"{side}_template")]
    covered = F.array_distinct(F.flatten(F.transform("found", lambda w: F.transform(
        F.sequence(w.item_at, w.item_at + w["length"] - 1), lambda i: F.struct(i.alias("i"), (i + w["shift"]).alias("at"))))))
    aligned = F.transform(covered, lambda p: F.struct(
        F.lower(F.get("item_words", p.i)).alias("item"), F.lower(F.get("doc_words", p["at"])).alias("doc"),
        F.get("item_template", p.i).alias("slot"), F.get("doc_template", p["at"]).alias("doc_slot")))
    slots = F.filter(aligned, lambda p: p.slot.isin(NUMBER, NAME, UNIT) & (p.slot == p.doc_slot))
    pairs = F.array_distinct(F.transform("slots", lambda p: F.struct(p["item"], p["doc"])))
    return (docs.select("doc_id", "text").join(places, "doc_id").select(*places.columns, *split("doc"))
            .join(items.select("item_id", *split("item")), "item_id")
            .withColumn("slots", slots)
            .where(F.size(pairs) == F.size(F.array_distinct("slots.item")))
            .groupBy("doc_id", "item_id")
            .agg(F.max("share").alias("share"), F.max(F.forall("slots", lambda p: p["item"] == p["doc"])).alias("exact")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
