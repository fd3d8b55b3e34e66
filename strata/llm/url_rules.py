"""Allow and block rules for URLs, held in cascades of Bloom filters.

A Bloom filter never misses a listed key but lets others pass. A cascade mends that for a known
universe of keys: its second level holds the unlisted keys that pass the first, its third
the listed keys that pass the second, and so on until nobody passes wrongly. The
first level that a key doesn't pass tells whether it is listed: exactly, for all keys of the
universe, and without a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_KEY, PROBES = 12, 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * PROBES + k), key), F.lit(bits)) for k in range(PROBES)]


def _filter(keys: DataFrame, level: int):
    """A Bloom filter of the ``key`` column as a function from key to condition; None if there are no keys."""
    count = keys.count()
    if not count:
        return None
    words = -(-count * BITS_PER_KEY // 64)
    place = F.explode(F.array(*_places(F.col("key"), level, 64 * words)))
    found = dict(keys.select(place.alias("place")).groupBy((F.col("place") / 64).cast("long").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))"))).collect())
    table = F.split(F.lit(",".join(str(found.get(w, 0)) for w in range(words))), ",").cast("array<bigint>")
    has = lambda p: F.getbit(F.get(table, (p / 64).cast("int")), (p % 64).cast("int")) == 1
    return lambda key: reduce(lambda a, b: a & b, [has(p) for p in _places(key, level, 64 * words)])


def cascade(listed: DataFrame, universe: DataFrame):
    """Exact membership in ``listed`` for all keys of ``universe`` (both with a string column ``key``), as a function from key to condition.

    The filters are part of the expression, so their size, about two bytes for each listed
    key, bounds what goes through the driver. Null keys are never listed. Repeated keys count once.
    """
    listed, levels = listed.where("key is not null").select("key").distinct(), []
    inside, outside = listed, universe.where("key is not null").select("key")
    while (level := _filter(inside, len(levels))) is not None:
        levels.append(level)
        passed = outside.where(level(F.col("key"))).distinct()
        inside, outside = (passed.join(listed, "key", "left_anti") if len(levels) == 1 else passed), inside

    def member(key: Column) -> Column:
        verdict = F.lit(len(levels) % 2 == 1)
        for k in range(len(levels) - 1, -1, -1):
            verdict = F.when(levels[k](key), verdict).otherwise(F.lit(k % 2 == 1))
        return F.coalesce(verdict & key.isNotNull(), F.lit(False))
    return member


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to each row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    where the path starts with the rule's. The longest one wins, and among equally
    long ones the one with the longer host. Where none fits, or the URL is null or malformed, ``rule`` is null and
    the URL is allowed, as it isn't listed. If a rule is given both ways, it blocks.
    Columns of ``pages`` with one of the four names are replaced.
    """
    pages = pages.withColumns({"host": host(F.col(url_column)), "path": path(F.col(url_column))})
    lengths = F.array(*[F.lit(n) for n, in rules.select(F.length("path")).distinct().collect()]).cast("array<int>")
    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    keys = F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(F.flatten(F.transform(
        names, lambda h: F.transform(fitting, lambda n: F.concat(h, F.lit("\n"), F.substring(F.col("path"), F.lit(1), n))))))
    universe = pages.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    named = rules.select(F.concat("host", F.lit("\n"), "path").alias("key"), "verdict")
    blocked = cascade(named.where("verdict = 'block'"), universe)
    allowed = cascade(named.where("verdict = 'allow'"), universe)
    hits = F.filter(keys, lambda key: blocked(key) | allowed(key))
    order = lambda key: F.struct(F.length(key), F.instr(key, "\n"), key.alias("key"))
    best = F.array_max(F.transform(hits, order))["key"]
    pages = pages.withColumn("rule", best)
    return pages.withColumns({"verdict": F.when(F.col("rule").isNotNull() & blocked(F.col("rule")), "block").otherwise("allow"),
                              "rule": F.translate("rule", "\n", "")})


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every URL of ``pages`` by a short list of rules."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule)]) for rule in RULES])
    rules = spark.range(1).select(F.inline(rows))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
