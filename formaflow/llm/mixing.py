"""Mix sources to target weights with whole documents, each taken up to three times.

Every document of a source is wanted equally often, say 1.4 times: once for
certain, and once more with a probability of 0.4. Pivotal rounding turns these
probabilities into decisions without changing a source's number of words. Two
open documents exchange probability, weighted by their words, in a random
direction until one of them is certain to go in or stay out; the other one meets
the next. Documents meet in order of size, so what stays open gets ever smaller.
The words that the very last one has too many or too few are made up for by
turning decisions on others. This runs in bounded groups of a source. The few
words by which each group still misses its share go on to a next, smaller round,
along with some of its small documents, whose decisions are turned there.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formaflow.runtime import materialize

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
GROUP = 50_000
FAN_IN = 64
SPARE = 100
_DECIDED = ("_row long, doc_id long, source string, size long, wanted double, extra double, missing double, bucket long, "
            "buckets long, carried boolean")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, n_docs, source_size, target) for each source of (source, size) rows.

    Sources, by code point and null last, weigh 1, 2, 3 in turn and share the
    size of all documents. No target is above ``MOST_COPIES`` times its source;
    what that leaves over goes to the others by weight. The windows see one row
    for each source.
    """
    listed = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    listed = (listed.withColumn("weight", F.get(weights, F.pmod(turn - 1, F.lit(len(WEIGHTS)))))
              .withColumn("most", F.col("source_size") * float(MOST_COPIES)))
    # Sources fill up in order of most / weight: those before the first that does not are at their most.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest, everything = order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    listed = listed.withColumn("level", level).withColumn("rank", F.row_number().over(order))
    is_open = F.col("level") * F.col("weight") < F.col("most")
    listed = listed.withColumn("level", F.min_by("level", F.when(is_open, F.col("rank"))).over(everything))
    return listed.select("source", "n_docs", "source_size",
                         F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")).alias("target"))


def _settle(group: pa.Table) -> pa.Table:
    """Decide ``extra`` (0 or 1) for all rows of a group.

    If its source has other groups, the ``SPARE`` smallest documents with words
    are ``carried``, the first of them with the words that the group misses.
    """
    group = group.sort_by([("size", "descending"), ("doc_id", "ascending"), ("_row", "ascending")])
    sizes, extra = group["size"].to_pylist(), group["extra"].to_pylist()
    draws = pd.util.hash_array(group["doc_id"].fill_null(-1).to_numpy()) / 2.0**64
    held = None
    for i, size in enumerate(sizes):
        if not _is_open(extra[i]):
            extra[i] = float(round(extra[i]))
        elif held is None:
            held = i
        else:
            to_held = min((1 - extra[held]) * sizes[held], extra[i] * size)
            from_held = min(extra[held] * sizes[held], (1 - extra[i]) * size)
            moved = to_held if draws[i] * (to_held + from_held) < from_held else -from_held
            extra[held] += moved / sizes[held]
            extra[i] -= moved / size
            still = [j for j in (held, i) if _is_open(extra[j])]
            for j in {held, i}.difference(still):
                extra[j] = float(round(extra[j]))
            held = still[0] if still else None
    missing = sum(group["missing"].to_pylist()) + (extra[held] * sizes[held] if held is not None else 0.0)
    start = held or 0
    for i in [*range(start, len(sizes)), *range(start)]:
        change = -sizes[i] if extra[i] == 1 else sizes[i]
        if abs(missing - change) < abs(missing):
            missing -= change
            extra[i] = 1.0 - extra[i] if i != held else 1.0
    if held is not None:
        extra[held] = float(extra[held] == 1)
    worded = sum(size > 0 for size in sizes)
    spare = range(max(0, worded - SPARE), worded) if group["buckets"][0].as_py() > 1 else range(0)
    columns = {"extra": pa.array(extra, pa.float64()),
               "missing": pa.array([missing if i == spare.start else 0.0 for i in range(len(sizes))], pa.float64()),
               "carried": pa.array([i in spare for i in range(len(sizes))])}
    return pa.table({c: columns.get(c, group[c]) for c in group.column_names})


def _is_open(chance: float) -> bool:
    return 1e-9 < chance < 1 - 1e-9


def plan_mix(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    ``copies`` says how often the mix takes the document, from 0 to
    ``MOST_COPIES``; a source's words come to its target but for part of one
    small document. Choices hang on ids and sizes alone, so reruns agree. Texts
    without words are taken as often as is certain for their source.
    """
    return _plan(docs.withColumn("_row", F.monotonically_increasing_id())).drop("_row")


def _plan(rows: DataFrame) -> DataFrame:
    """The plan of ``plan_mix``, with the key ``_row`` of each row."""
    sized = materialize(rows.select("_row", "doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = materialize(source_targets(sized))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    buckets = F.greatest(F.ceil(F.col("n_docs") / GROUP), F.lit(1))
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .select("_row", "doc_id", sized["source"], "size", wanted.alias("wanted"),
                    F.when(F.col("size") > 0, wanted - F.floor(wanted)).otherwise(0.0).alias("extra"),
                    F.lit(0.0).alias("missing"), F.pmod(F.xxhash64("doc_id"), buckets).alias("bucket"),
                    buckets.alias("buckets"), F.lit(False).alias("carried")))
    most = -(-(targets.agg(F.max("n_docs")).first()[0] or 0) // GROUP)
    decided = None
    while True:
        rows = materialize(rows.groupBy("source", "bucket").applyInArrow(_settle, _DECIDED))
        settled = rows.filter("NOT carried")
        decided = settled if decided is None else decided.union(settled)
        if most <= 1:
            break
        rows = (rows.filter("carried").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
                .withColumn("buckets", F.ceil(F.col("buckets") / FAN_IN)))
        most = -(-most // FAN_IN)
    return (decided.join(targets, decided["source"].eqNullSafe(targets["source"]))
            .select("_row", "doc_id", decided["source"], "size", "source_size", "target",
                    (F.floor("wanted") + F.col("extra")).cast("int").alias("copies")))


def mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as the plan takes it, also where ids are null or repeated."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = _plan(rows).filter("copies > 0").select("_row", F.col("copies").alias("_copies"))
    repeated = rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*docs.columns)
