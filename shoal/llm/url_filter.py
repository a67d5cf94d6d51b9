"""Judge URLs against host and path rules with hash-prefix joins.

Every URL is expanded into expressions: each host suffix it belongs to, combined with each prefix
of its path. A rule is one such expression. Expressions and rules meet in an equi-join on a short
hash prefix, full digests confirm each match, and the longest matching rule decides. Only built-in
functions run, so the rule set can hold millions of rows and the pages any number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.session import cut_lineage
from shoal.tables import read_table

#: host, path, verdict
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DEFAULT_VERDICT = "allow"
_PREFIX_HEX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Empty for NULL and for text without ``://``.
    """
    return F.translate(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty for NULL and without ``://``."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url",
               default_verdict: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains when the URL's
    path starts with the rule's path. The longest rule wins; of equally long rules, the one with
    the longer host, and of a rule listed both ways, ``block``. URLs that no rule fits get a NULL
    rule and ``default_verdict``.

    NULL and malformed URLs have an empty host and path and fit no rule. Rules with a NULL part
    never fit. Repeated pages are each judged; columns of ``pages`` named like an added column are
    replaced. Each distinct URL is expanded once, however many pages share it.
    """
    known = (rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
             .select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                     F.col("verdict").alias("rule_verdict"))
             .withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path")))
             .withColumn("short_hash", F.substring("rule_digest", 1, _PREFIX_HEX_DIGITS)))
    # One row per (number of host labels, path length) in use: bounded by how long hosts and URLs get.
    shapes = (known.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars"))
              .distinct().collect())
    urls = (pages.select(F.col(url_column).alias("judged_url")).where("judged_url IS NOT NULL").distinct()
            .withColumn("url_host", url_host(F.col("judged_url"))).withColumn("url_path", url_path(F.col("judged_url")))
            .withColumn("labels", F.split("url_host", r"\.")))
    tries = F.array(*[F.struct(F.lit(s["labels"]).alias("n"), F.lit(s["chars"]).alias("chars")) for s in shapes]) \
        if shapes else F.expr("cast(array() as array<struct<n:int,chars:int>>)")
    fitting = F.filter(tries, lambda t: (t["n"] <= F.size("labels")) & (t["chars"] <= F.length("url_path")))
    expressions = (
        urls.withColumn("shape", F.explode(fitting))
        .withColumn("suffix", F.array_join(F.slice("labels", -F.col("shape.n"), F.col("shape.n")), "."))
        .withColumn("digest", _digest(F.col("suffix"), F.substring("url_path", F.lit(1), F.col("shape.chars"))))
        .select("judged_url", "digest", F.substring("digest", 1, _PREFIX_HEX_DIGITS).alias("short_hash")))
    precedence = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"),
                          F.col("rule_verdict") == "block", F.concat("rule_host", "rule_path").alias("rule"),
                          F.col("rule_verdict").alias("verdict"))
    judged = (expressions.join(known, "short_hash").where("digest = rule_digest")
              .groupBy("judged_url").agg(F.max(precedence).alias("winner")))
    judged = cut_lineage(judged)
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in added or c == url_column]
    url = F.col(f"page.`{url_column}`")
    joined = pages.select(*kept).alias("page").join(judged.alias("judged"), url == F.col("judged.judged_url"), "left")
    return joined.select(
        *[F.col(f"page.`{c}`") for c in kept if c not in added], url_host(url).alias("host"), url_path(url).alias("path"),
        F.col("judged.winner.rule").alias("rule"), F.coalesce("judged.winner.verdict", F.lit(default_verdict)).alias("verdict"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the site rules: ``page_id, host, path, rule, verdict``."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")
