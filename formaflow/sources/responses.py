"""Saved JSON responses of the sessions and trainees API.

A response body is parsed as VARIANT, which fails on text that isn't JSON and
tells an absent key from a null one. A body without a list of items, such as an
error message saved as a page, is an error too: read as an empty page it would end
the crawl early, and its trainees would be lost. Only the declared fields are taken
out of a body, so phone numbers and birth dates go no further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formaflow import schema as S

SESSION_ITEM = T.StructType([f for f in S.SESSION_ITEMS.fields if f.name not in ("run_id", "pos", "fetched_at")])


def _items(body: Column, item: T.StructType, label: Column) -> Column:
    listed = F.try_variant_get(body, "$.items", "array<variant>").isNotNull()
    return F.when(listed, F.variant_get(body, "$.items", f"array<{item.simpleString()}>")).otherwise(
        F.raise_error(F.concat(F.lit("API response without a list of items: "), label)))


def session_items(responses: DataFrame) -> DataFrame:
    """The items of sessions responses (run_id, fetched_at, body), in the shape of the raw table."""
    parsed = responses.select("run_id", "fetched_at", F.parse_json("body").alias("body"))
    items = _items(F.col("body"), SESSION_ITEM, F.format_string("run %d", "run_id"))
    return (parsed.select("run_id", "fetched_at", F.posexplode(items).alias("pos", "item"))
            .select("run_id", F.col("pos").cast("int").alias("pos"), "fetched_at", "item.*"))


def trainee_pages(responses: DataFrame) -> DataFrame:
    """Trainee pages from (run_id, page_no, fetched_at, body), in the shape of the raw table."""
    parsed = responses.select("run_id", "page_no", "fetched_at", F.parse_json("body").alias("body"))
    items = _items(F.col("body"), S.TRAINEE_ITEM, F.format_string("run %d, page %d", "run_id", "page_no"))
    values = [F.variant_get("body", f"$.{f}", t).alias(f) for f, t in (("next_cursor", "string"), ("count", "int"), ("total", "int"))]
    return parsed.select("run_id", "page_no", "fetched_at", *values, items.alias("items"))
