"""URL filter: rules for hosts and paths, and boosted trees for all other URLs.

Gradient-boosted trees learn from the URLs that a rule decides and from a table
of labelled URLs, if there is one, and judge the rest.  Their features are
lexical: length, depth, digits, entropy, parameters, and how often other
labelled hosts with the same ending are blocked.  A rule says nothing about
hosts that it does not name, so URLs labelled by rules do not count there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import col, saved

FEATURES = ["length", "host_length", "depth", "host_parts", "digit_ratio", "symbol_ratio", "entropy",
            "parameters", "blocked_ending", "blocked_host_word"]


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host, its subdomains, and the paths below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    split = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    lower = F.translate(F.regexp_extract(url, split, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(url, split, 2), F.lit(""))


def matched_rule(rules: list[Rule]) -> Column:
    """Name and verdict of the longest rule that fits ``host`` and ``path``, else null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) \
            & F.startswith("path", F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(chosen)
    return chosen


def with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of rows with ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(url, pattern, "")) / length

    letters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(
        _surprise((F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)))
    return urls.select(
        "*", F.length(url).cast("double").alias("length"), F.length("host").cast("double").alias("host_length"),
        F.size(F.split("path", "/")).cast("double").alias("depth"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_parts"),
        share(r"[^0-9]").alias("digit_ratio"), share(r"[\p{L}\p{N}]").alias("symbol_ratio"),
        entropy.alias("entropy"),
        F.when(url.contains("?"), F.size(F.split(F.regexp_replace(url, r"(?s)^[^?]*\?", ""), "[&;]")))
        .otherwise(0).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("ending"), F.substring_index("host", ".", -2).alias("site"))


def _surprise(share: Column) -> Column:
    return -share * F.log2(share)


@dataclass(frozen=True)
class SuffixShares:
    """Share of blocked URLs by the end of their hosts, drawn to one half where there are few.

    ``others`` holds, for each fifth of the hosts, the shares among all other
    hosts, so that no row's own label is part of its features.
    """

    column: str
    name: str
    overall: DataFrame
    others: DataFrame

    @staticmethod
    def of(labelled: DataFrame, column: str, name: str) -> SuffixShares:
        part = labelled.groupBy(column, "fold").agg(F.sum("label").alias("b"), F.count("*").alias("n"))
        total = part.groupBy(column).agg(F.sum("b").alias("blocked"), F.sum("n").alias("all"))
        return SuffixShares(
            column, name,
            saved(total.select(column, ((F.col("blocked") + 1) / (F.col("all") + 2)).alias(name))),
            saved(part.join(total, column).select(column, "fold", (
                (F.col("blocked") - F.col("b") + 1) / (F.col("all") - F.col("n") + 2)).alias(name))))

    def add_to(self, urls: DataFrame, training: bool = False) -> DataFrame:
        """``urls`` with the share, one half where nothing is known."""
        joined = urls.join(self.others, [self.column, "fold"], "left") if training \
            else urls.join(self.overall, self.column, "left")
        return joined.fillna(0.5, [self.name])


def fit(labelled: DataFrame, max_rows: int = 20_000, trees: int = 10, depth: int = 4
        ) -> tuple[GBTClassificationModel | float, list[SuffixShares]]:
    """Trees and suffix shares from rows with features, a ``label`` (1: block) and ``by_rule``.

    The shares cover all rows not labelled by a rule; the trees learn from the
    ``max_rows`` rows with the smallest hashed URLs.  With a single class the
    model is that label.
    """
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("host"), F.lit(5)))
    free = labelled.where("not by_rule")
    shares = [SuffixShares.of(free, "ending", "blocked_ending"), SuffixShares.of(free, "site", "blocked_host_word")]
    rows = labelled.orderBy(F.xxhash64("url"), "url").limit(max_rows)
    judged = rows.where("not by_rule")
    for share in shares:
        judged = share.add_to(judged, training=True)
    ruled = rows.where("by_rule").withColumns({share.name: F.lit(0.5) for share in shares})
    label = F.col("label").cast("double").alias("label")
    rows = saved(judged.select(*FEATURES, label).unionAll(ruled.select(*FEATURES, label)))
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return (low or 0.0), shares
    trees_of = GBTClassifier(maxIter=trees, maxDepth=depth, seed=5, featuresCol="features", labelCol="label")
    return trees_of.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)), shares


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url",
               labelled: DataFrame | None = None, **options) -> DataFrame:
    """``key, host, path, rule, verdict`` for every row: the rule's verdict, else the trees'.

    ``labelled`` holds further URLs to learn from, as ``url`` and ``label`` (1: block);
    rows with a null in either are left out.

    A null URL, or one without ``://``, has an empty host and path, so no rule
    fits it and the trees decide.
    """
    host, path = host_and_path(col(url))
    parsed = pages.select(col(key).alias("_key"), col(url).alias("url"), host.alias("host"), path.alias("path")) \
        .withColumn("found", matched_rule(rules))
    decided = with_features(parsed.where("found is not null")
                            .select("url", "host", "path", (F.col("found.verdict") == "block").cast("int").alias("label"),
                                    F.lit(True).alias("by_rule")))
    if labelled is not None:
        host, path = host_and_path(F.col("url"))
        decided = decided.unionAll(with_features(
            labelled.where("url is not null and label is not null").select(
                "url", host.alias("host"), path.alias("path"), F.col("label").cast("int").alias("label"),
                F.lit(False).alias("by_rule"))))
    model, shares = fit(decided, **options)
    rest = with_features(parsed.where("found is null"))
    for share in shares:
        rest = share.add_to(rest)
    if isinstance(model, float):
        rest = rest.withColumn("prediction", F.lit(model))
    else:
        rest = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rest))
    return parsed.where("found is not null").select(
        F.col("_key").alias(key), "host", "path", "found.rule", "found.verdict").unionAll(rest.select(
            F.col("_key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"),
            F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("verdict")))
