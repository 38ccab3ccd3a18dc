"""URL filters: nested host and path rules matched by one sorted sweep.

A rule's canonical key is its host with the labels reversed, a separator, and its path prefix
(``org.example//es/``).  A url fits a rule of its own host exactly if its key starts with the rule's,
so a rule is an interval of the sorted keys, and the intervals of two rules are nested or disjoint.
Urls and rules are sorted together by key: at each url, the last rule passed and the rules around it
are the stack of those that may still be open, and the deepest one that the url lies in applies.
Subdomains are covered by sweeping a url once for each parent domain of its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (host, path prefix, verdict) of the rules that the page report applies.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _with_enclosing(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules open at its key: itself and those whose key begins it."""
    own = (rules.where(F.col("host").isNotNull() & (F.col("host") != "") & F.col("path").isNotNull())
           .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path")
           .agg(F.when(F.max(F.col("verdict") == "block"), "block").otherwise("allow").alias("verdict"))
           .withColumn("key", _key(F.reverse(F.split("host", r"\.")), F.col("path")))
           .withColumn("rule", F.concat("host", "path")))
    starts = own.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))).alias("start"))
    outer = own.select(F.col("key").alias("start"), F.struct(F.length("key").alias("depth"), F.col("key").alias("key"),
                                                           "rule", "verdict").alias("open"))
    return starts.join(outer, "start").groupBy("key").agg(F.sort_array(F.collect_list("open")).alias("stack"))


def apply_url_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow",
                    slices: int | None = None) -> DataFrame:
    """All columns of ``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits its host and
    all subdomains if the path starts with the rule's; the longest fitting rule (host and path together;
    then the longer host) wins.  Without one, ``rule`` is null and ``verdict`` is ``default``.  Null urls
    and urls without ``://`` have an empty host and path and fit no rule.  If a rule is given twice with
    both verdicts, it blocks.  Columns of ``pages`` named like the four results are replaced; repeated
    rows stay.  Urls are dealt into ``slices`` at random, each swept with all rules, so a host with many
    pages never gathers in one task.
    """
    slices = slices or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col(url_col).alias("url")).distinct()
    urls = (urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .where(F.col("host") != "").withColumn("slice", F.pmod(F.xxhash64("url"), F.lit(slices)).cast("int")))
    labels = F.reverse(F.split("host", r"\."))
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, F.lit(1), n), F.col("path")))
    asked = urls.select("slice", F.explode(domains).alias("key"), "url", F.lit(None).cast(
        "array<struct<depth:int,key:string,rule:string,verdict:string>>").alias("stack"))
    every = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    marks = _with_enclosing(rules).select(every.alias("slice"), "key", F.lit(None).cast("string").alias("url"), "stack")

    # Rules sort before urls with the same key.
    sweep = (Window.partitionBy("slice").orderBy(F.col("key"), F.col("url").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = (asked.unionByName(marks).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
             .where(F.col("url").isNotNull() & F.col("stack").isNotNull())
             .withColumn("open", F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"])))
             .where(F.size("open") > 0))
    deepest = F.element_at("open", -1)
    winners = (swept.groupBy("url")
               .agg(F.max(F.struct(F.length(deepest["rule"]).alias("length"), F.length(F.substring_index(deepest["rule"], "/", 1)),
                                   deepest["rule"].alias("rule"), deepest["verdict"].alias("verdict"))).alias("won")))
    results = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in results or c == url_col]
    joined = pages.select(*[F.col(c) for c in kept], F.col(url_col).alias("__url"))
    return (joined.join(winners.select(F.col("url").alias("__url"), "won"), "__url", "left")
            .select(*[F.col(c) for c in kept], url_host(F.col("__url")).alias("host"), url_path(F.col("__url")).alias("path"),
                    F.col("won.rule").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages may be used, by their address."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return apply_url_rules(pages, rules).drop("url")
