"""Accept or reject web addresses: host and path rules first, then a learned model.

:func:`parts` splits an address into host and path.  :func:`matching_rule` finds
the longest rule that fits.  Addresses that no rule judges are scored by
gradient-boosted trees over lexical features of the address (lengths, depth, digit
ratio, character entropy, parameter counts, and how many addresses and hosts of the
whole table share the host's suffix).

The trees are fitted on at most ``sample_rows`` labelled addresses, chosen by the
smallest hash so that reruns agree.  The suffixes are counted over all addresses in a
pass of its own.  Everything else is a column expression, with no Python on the executors.

Odd input: a null address, or one without ``://``, has an empty host and path and is
scored like any other.  Repeated rows are judged alike, an empty table gives an empty
result, and further input columns are not used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored, table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """Judges a host, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def parts(url: str) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path`` of the address column ``url``."""
    start = F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.col(url).substr(start + 3, F.length(url))).otherwise("")
    return {"host": F.translate(F.regexp_extract(rest, "^[^/?#]*+", 0), UPPER, UPPER.lower()),
            "path": F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1)}


def matching_rule(rules: tuple[Rule, ...], value: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits ``host`` and ``path``; else null."""
    found = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):  # the longest is tested first
        fits = (((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
                & F.col("path").startswith(r.path))
        found = F.when(fits, F.lit(getattr(r, value))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy, in bits, of the characters a-z, 0-9 and the rest."""
    n = F.greatest(F.length(text), F.lit(1)).cast("double")
    known = "abcdefghijklmnopqrstuvwxyz0123456789"
    low = F.lower(text)
    shares = [(F.length(text) - F.length(F.replace(low, F.lit(c), F.lit("")))) / n for c in known]
    terms = [F.when(p > 0, -p * F.log2(p)).otherwise(0.0) for p in shares]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def lexical_features(url: str) -> dict[str, Column]:
    """Numbers describing the address ``url``; ``host`` and ``path`` must be columns."""
    u = F.coalesce(F.col(url), F.lit(""))
    host, path = F.col("host"), F.col("path")
    query = F.regexp_extract(u, r"^[^?#]*+\?([^#]*+)", 1)
    count = lambda text, what: F.length(text) - F.length(F.replace(text, F.lit(what), F.lit("")))
    digits = F.length(F.regexp_replace(u, "[^0-9]++", ""))
    return {"n_chars": F.length(u), "n_host": F.length(host), "n_path": F.length(path),
            "depth": count(path, "/"), "n_labels": count(host, ".") + F.length(host).cast("boolean").cast("int"),
            "hyphens": count(host, "-"), "digit_share": digits / F.greatest(F.length(u), F.lit(1)),
            "host_entropy": _entropy(host), "parameters": F.when(query == "", 0).otherwise(count(query, "&") + 1),
            "n_query": F.length(query), "secure": u.startswith("https:").cast("int"),
            "fragment": u.contains("#").cast("int")}


def _suffix(depth: int) -> Column:
    return F.substring_index("host", ".", -depth)


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and the suffix table, or one constant verdict when only one label was seen."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame | None
    constant: str = "allow"

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add ``learned``: ``allow`` or ``block`` for each row with ``host``, ``path`` and the features."""
        if self.trees is None:
            return pages.withColumn("learned", F.lit(self.constant))
        scored = self.trees.transform(_vector(pages, self.suffixes))
        return scored.withColumn("learned", F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))


FEATURES = ["n_chars", "n_host", "n_path", "depth", "n_labels", "hyphens", "digit_share", "host_entropy",
            "parameters", "n_query", "secure", "fragment", "suffix_rows", "suffix_hosts"]


def _vector(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    known = pages.withColumn("suffix", _suffix(2)).join(suffixes, "suffix", "left")
    known = known.fillna(0.0, ["suffix_rows", "suffix_hosts"])
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(known)


def count_suffixes(pages: DataFrame) -> DataFrame:
    """One row per suffix of the column ``host``: logarithms of its numbers of rows and of different hosts."""
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that its size is known when a join with it is planned.
    return stored(hosts.groupBy(_suffix(2).alias("suffix")).agg(
        F.log1p(F.sum("n")).alias("suffix_rows"), F.log1p(F.count(F.lit(1))).alias("suffix_hosts")), "suffixes")


def fit(labelled: DataFrame, suffixes: DataFrame, *, sample_rows: int = 8000, trees: int = 12, depth: int = 4,
        seed: int = 7) -> UrlModel:
    """Fit the trees on rows with ``url`` and ``verdict``; ``suffixes`` comes from :func:`count_suffixes`.

    At most ``sample_rows`` rows are used: those whose address has the smallest hash.
    """
    rows = (labelled.where(F.col("verdict").isNotNull()).select("url", "verdict")
            .orderBy(F.xxhash64("url", F.lit(seed)), "url").limit(sample_rows))
    rows = rows.withColumns(parts("url")).withColumns(lexical_features("url")).withColumn(
        "label", (F.col("verdict") == "block").cast("double")).cache()
    seen = {r.label for r in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        rows.unpersist()
        return UrlModel(None, None, "block" if seen == {1.0} else "allow")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, stepSize=0.3).fit(
        _vector(rows, suffixes).select("features", "label"))
    rows.unpersist()
    return UrlModel(model, suffixes)


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, **fitting) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The labelled addresses are those that a rule judges; ``fitting`` goes to :func:`fit`.
    """
    split = pages.select("page_id", "url").withColumns(parts("url"))
    judged = split.withColumns({"rule": matching_rule(rules, "name"), "verdict": matching_rule(rules, "verdict")})
    model = fit(judged, count_suffixes(split), **fitting)
    out = model.judge(judged.withColumns(lexical_features("url")))
    return out.select("page_id", "host", "path", "rule", F.coalesce("verdict", "learned").alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page address with the standing rules and the learned model."""
    return filter_urls(table(spark, folder, "pages"))
