"""URL filtering by path templates learned per host.

Every host gets a tree of path templates. Path segments with few pages and labels of their own
become wildcards; the file extension of a numbered page stays. Each node of the tree counts its pages
and those labelled good or bad. A branch whose share of bad pages is statistically similar to
that of its parent is merged into the parent, so a template is judged by the closest ancestor
that stands out. Its smoothed share of bad pages decides the verdict. Explicit rules for
hosts and path prefixes come first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.storage import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``(name, verdict)``; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(paths: DataFrame, min_share: float = 0.02, min_pages: int = 20, min_labels: int = 3) -> DataFrame:
    """The template of each distinct ``(host, path)``, an array of segments.

    ``paths`` also has ``pages`` and ``labelled``, the numbers of pages and of labelled pages on
    each path. A segment stays as it is if ``min_pages`` pages or ``min_labels`` labelled pages of
    the host have it at this depth, however large the host is. Without a digit, ``min_share`` of
    the host's pages at this depth is enough too.
    """
    place = ["host", "depth", "segment"]
    segments = paths.select("host", "path", "pages", "labelled", F.posexplode(F.split("path", "/")).alias("depth", "segment"))
    enough = (F.sum("pages") >= min_pages) | (F.sum("labelled") >= min_labels)
    known = segments.groupBy(*place).agg(enough.alias("known"))
    shown = F.regexp_replace("segment", r"^[^.]*\p{N}[^.]*", "*")
    segments = segments.join(known, place).withColumn("segment", F.when(F.col("known"), F.col("segment")).otherwise(shown))
    totals = segments.groupBy("host", "depth").agg(F.sum("pages").alias("all"))
    common = (segments.groupBy(*place).agg(F.sum("pages").alias("n"), enough.alias("enough")).join(totals, ["host", "depth"])
              .select(*place, (F.col("enough") | (F.col("n") >= min_share * F.col("all"))).alias("literal")))
    named = segments.join(common, place).select(
        "host", "path", "depth", F.when(F.col("literal"), F.col("segment")).otherwise("*").alias("segment"))
    ordered = F.sort_array(F.collect_list(F.struct("depth", "segment")))
    return named.groupBy("host", "path").agg(ordered.getField("segment").alias("template"))


def template_verdicts(templates: DataFrame, prior_pages: float = 5.0, similar_z: float = 2.0,
                      max_bad_share: float = 0.5) -> DataFrame:
    """Verdict and smoothed share of bad pages for every template of every host.

    ``templates`` has ``host``, ``template``, ``pages``, ``labelled`` and ``bad``. A node's share
    of bad pages is smoothed towards the share over all hosts with the weight of ``prior_pages``
    pages. A node keeps its own share if its labels lie more than ``similar_z`` standard errors from
    its parent's share; otherwise, and without labels of its own, it takes the parent's. Without any label, all templates are allowed.
    """
    counts = templates.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "bad")])
    base = counts.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    prefix = F.array_join(F.slice("template", F.lit(1), F.col("depth")), "/")
    members = (counts.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("template"))))
               .withColumn("node", prefix))
    nodes = (members.groupBy("host", "depth", "node").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
             .select("host", "depth", "node", "n", "b",
                     ((F.col("b") + prior_pages * base) / (F.col("n") + prior_pages)).alias("share")))
    down = Window.partitionBy("host", "template").orderBy("depth")
    parent = F.lag("share").over(down)
    error = F.sqrt(F.greatest(parent * (1 - parent), F.lit(0.01)) * (F.col("n") + prior_pages))
    stands_out = parent.isNull() | (F.abs(F.col("b") - F.col("n") * parent) > similar_z * error)
    return (members.select("host", "template", "depth", "node").join(nodes, ["host", "depth", "node"])
            .withColumn("stands_out", stands_out)
            .groupBy("host", "template")
            .agg(F.max(F.when(F.col("stands_out"), F.struct("depth", "share"))).getField("share").alias("bad_share"))
            .withColumn("template_verdict", F.when(F.col("bad_share") >= max_bad_share, "block").otherwise("allow")))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``) by rules, else by template.

    ``labels`` has ``page_id`` and ``bad`` (0 or 1) for some pages; null labels are ignored and
    several labels of a page are averaged. Columns: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict``, ``template``, ``bad_share``. Rows with a null or unusable
    URL have an empty host and path and are judged as one host. Repeated rows are each judged.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = labels.where(F.col("bad").isNotNull()).groupBy("page_id").agg(F.avg("bad").alias("bad"))
    paths = pages.join(labels, "page_id", "left").groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"))
    templates = path_templates(paths).join(paths, ["host", "path"])
    judged = templates.join(template_verdicts(templates), ["host", "template"]).select(
        "host", "path", F.array_join("template", "/").alias("template"), "bad_share", "template_verdict")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (pages.join(judged, ["host", "path"]).withColumn("matched", rule)
            .select("page_id", "host", "path", F.col("matched.name").alias("rule"),
                    F.coalesce("matched.verdict", "template_verdict").alias("verdict"), "template", "bad_share"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every URL of ``pages``; low quality labels mark bad pages."""
    labels = table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), (F.col("quality") == 0).cast("int").alias("bad"))
    return judge_urls(table(spark, data_dir, "pages"), labels)
