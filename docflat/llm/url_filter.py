"""URL filter: allow and block pages by host and path rules and by a list of blocked hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm.bloom_cascade import BloomCascade
from docflat.session import read_table, work_dir

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Words of host names that stand for gambling, sold medicine, adult content and link farms.
BLOCKED_WORDS = (
    "casino", "casinos", "bet", "bets", "betting", "poker", "slots", "lottery",
    "pills", "pharma", "viagra", "cialis",
    "adult", "porn", "sex", "xxx", "escort", "escorts",
    "spam", "warez", "linkfarm",
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is undefined."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def hosts_with_words(pages: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS) -> DataFrame:
    """All distinct hosts of ``pages`` (column url) with a blocked word in their name, as column host.

    Words are what stands between dots, hyphens and digits, so that ``alphabet.example`` isn't a bet.
    """
    found = F.arrays_overlap(F.split("host", "[^a-z]+"), F.array(*map(F.lit, blocked_words)))
    return pages.select(url_host(F.col("url")).alias("host")).where(found).distinct()


def filter_urls(pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed_host`` and ``verdict`` to every page.

    ``rules`` has the columns host, path and verdict (allow or block), ``blocked_hosts`` has
    host.  A rule fits its host and all subdomains if the path starts with the rule's path; the
    longest rule (host and path together) decides, a longer host before a longer path.  Where no
    rule fits, pages of a blocked host or of its subdomains are blocked and all others allowed.

    Each url can only match keys of the shapes that the lists hold: so many host labels and so
    many path characters.  These keys, over all pages, are the universe of one Bloom cascade per
    list, so the pages themselves are judged in one scan without join or shuffle.  If one rule
    is given with both verdicts, block wins.  Columns of ``pages`` with the added names are
    replaced; all rows stay, repeated ones too.
    """
    lists = {
        "allow": rules.where("verdict = 'allow'").select("host", "path"),
        "block": rules.where("verdict = 'block'").select("host", "path"),
        "hosts": blocked_hosts.select("host", F.lit("").alias("path")),
    }
    listed = None
    for name, entries in lists.items():
        part = entries.where("host is not null and path is not null").select(
            F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"),
            F.concat("host", "path").alias("key"), F.lit(name).alias("list"))
        listed = part if listed is None else listed.unionByName(part)
    shapes = sorted(tuple(r) for r in listed.select("labels", "chars").distinct().collect())

    def keys(host: Column, path: Column) -> list[Column]:
        return [F.when(F.length(path) >= chars, F.concat(F.substring_index(host, ".", -labels),
                                                         F.substring(path, 1, chars)))
                for labels, chars in shapes]

    added = ("host", "path", "rule", "listed_host", "verdict")
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"),
                                  "listed_host": F.lit(False), "verdict": F.lit("allow")})
    flags = [F.max(F.col("list") == name).alias(name) for name in lists]
    seen = (pages.select(F.explode(F.array(*keys(F.col("host"), F.col("path")))).alias("key"))
            .where("key is not null").distinct())
    path = work_dir(pages.sparkSession, "url-keys")
    (seen.withColumn("list", F.lit("")).unionByName(listed.select("key", "list"))
     .groupBy("key").agg(*flags).write.parquet(path))
    universe = pages.sparkSession.read.parquet(path)
    cascades = {name: BloomCascade(universe.select("key", F.col(name).alias("listed")))
                for name in lists}
    kept = [c for c in pages.columns if c not in added]
    for name, cascade in cascades.items():
        pages = cascade.with_filters(pages, f"_{name}")

    def longest(name: str) -> Column:
        """The longest key of the url in the list: its length, host length and text."""
        hits = [F.when(cascades[name].contains(key, f"_{name}"),
                       F.struct(F.length(key).alias("n"),
                                F.length(F.substring_index(key, "/", 1)).alias("host"),
                                key.alias("key")))
                for key in keys(F.col("host"), F.col("path"))]
        return F.greatest(*hits, F.lit(None).cast("struct<n:int,host:int,key:string>"))

    pages = pages.withColumns({f"_{name}_key": longest(name) for name in cascades})
    block = F.col("_block_key").isNotNull() & (
        F.col("_allow_key").isNull() | (F.col("_block_key") >= F.col("_allow_key")))
    rule = F.when(block, F.col("_block_key.key")).otherwise(F.col("_allow_key.key"))
    blocked = F.when(rule.isNotNull(), block).otherwise(F.col("_hosts_key").isNotNull())
    return pages.select(*kept, "host", "path", rule.alias("rule"),
                        F.col("_hosts_key").isNotNull().alias("listed_host"),
                        F.when(blocked, "block").otherwise("allow").alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str,
                      rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url.

    Where no rule fits, pages of hosts with a blocked word in their name are blocked.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    path = work_dir(spark, "blocked-hosts")
    hosts_with_words(pages).write.parquet(path)
    return filter_urls(pages, spark.createDataFrame(list(rules), "host string, path string, verdict string"),
                       spark.read.parquet(path)).drop("url")
