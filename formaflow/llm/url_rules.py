"""Allow and block urls by host and path rules, as a sorted sweep over nested intervals.

With its labels reversed, a host's subdomains begin with the host itself, so a
rule ``example.org/es/`` covers one interval of the keys ``org.example/es/...``.
Urls take part once for each number of labels that rules have. Rules and urls
are sorted together; where a rule begins it becomes the active one, where it
ends the rule around it is active again, and each url is under the rule that is
active where it stands. A sorted range that starts inside a rule gets its state
from the ranges before it. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formaflow.runtime import materialize

ALLOW, BLOCK = "allow", "block"
# Sorts after every key that continues the text before it.
_END = "\U0010FFFF"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, depth: Column, path: Column) -> Column:
    """Depth, the first labels of the reversed host, and the path; the break between them sorts before all else."""
    return F.concat(F.lpad(depth.cast("string"), 4, "0"), F.lit("\0"),
                    F.array_join(F.slice(labels, F.lit(1), depth), "."), F.lit("\0"), path)


def _rule_events(rules: DataFrame) -> DataFrame:
    """(key, rule) at each place where another rule becomes the active one; null after the outermost."""
    ruled = rules.dropDuplicates(["host", "path"]).select(
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("rule"),
        _key(_labels(F.col("host")), F.size(_labels(F.col("host"))), F.col("path")).alias("begin"))
    # The rule around a rule is the longest other one whose key its own key continues.
    starts = ruled.select("begin", F.explode(F.sequence(F.lit(1), F.greatest(F.length("begin") - 1, F.lit(1)))).alias("n"))
    around = (starts.select("begin", F.substring("begin", F.lit(1), F.col("n")).alias("outer_begin"))
              .filter("outer_begin != begin")
              .join(ruled.select(F.col("begin").alias("outer_begin"), F.col("rule").alias("outer")), "outer_begin")
              .groupBy("begin").agg(F.max_by("outer", F.length("outer_begin")).alias("outer")))
    ends = ruled.join(around, "begin", "left").select(F.concat("begin", F.lit(_END)).alias("key"), F.col("outer").alias("rule"))
    return ruled.select(F.col("begin").alias("key"), "rule").union(ends)


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each distinct id and url.

    ``rules`` has (host, path, verdict). A rule fits its host and all subdomains
    where the url's path starts with its path; of several the longest wins, then
    the one with the longer host. A url under no rule is allowed and its rule is
    null; so is one that is null or has no ``://``, whose host and path are empty.
    """
    given = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).distinct()
    parts = given.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # A host has at most 127 labels, so these are few.
    depths = [r[0] for r in rules.select(F.size(_labels(F.col("host")))).distinct().collect()]
    labels = _labels(F.col("host"))
    fitting = F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda d: d <= F.size(labels))
    keyed = (parts.withColumn("depth", F.explode(fitting))
             .select("page_id", "url", _key(labels, F.col("depth"), F.col("path")).alias("key")))
    events = _rule_events(rules)
    none = F.lit(None)
    line = keyed.select("key", F.lit(1).alias("kind"), "page_id", "url", none.cast(events.schema["rule"].dataType).alias("rule")).union(
        events.select("key", F.lit(0), none.cast(keyed.schema["page_id"].dataType), none.cast("string"), "rule"))
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "kind", "page_id", "url"]
    line = materialize(line.repartitionByRange(n, *order).withColumn("range", F.spark_partition_id()))
    state = F.when(F.col("kind") == 0, F.struct("rule"))
    so_far = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each sorted range: the state in which it leaves the sweep.
    left = line.filter("kind = 0").groupBy("range").agg(F.max_by(F.struct("rule"), "key").alias("left"))
    ranges = line.select("range").distinct().join(left, "range", "left")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    entered = ranges.select("range", F.last("left", ignorenulls=True).over(earlier).alias("entered"))
    found = (line.withColumn("state", F.last(state, ignorenulls=True).over(so_far)).filter("kind = 1")
             .join(F.broadcast(entered), "range")
             .groupBy("page_id", "url").agg(F.max(F.coalesce("state", "entered")["rule"]).alias("best"))
             .filter("best IS NOT NULL"))
    same = parts["page_id"].eqNullSafe(found["page_id"]) & parts["url"].eqNullSafe(found["url"])
    return parts.join(found, same, "left").select(
        parts["page_id"], "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"))
