"""Saved trainee API pages to crawl items.

A run's crawl is its pages in page order up to and including the first page
whose next_cursor is NULL or empty; later (stray) pages are ignored and a run
without such a page has an incomplete crawl. The last page per run is a small
aggregate joined back to the pages, so pages are never sorted per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow.schema import ALLOWED_TRAINEE_FIELDS


def last_pages(pages: DataFrame) -> DataFrame:
    """(run_id, last_page) for runs whose crawl has a last page."""
    terminal = F.col("next_cursor").isNull() | (F.col("next_cursor") == "")
    return (pages.groupBy("run_id")
            .agg(F.min(F.when(terminal, F.col("page_no"))).alias("last_page"))
            .filter(F.col("last_page").isNotNull()))


def crawl_status(pages: DataFrame) -> DataFrame:
    """Per run: pages saved, completeness, pages used and ignored, items used."""
    terminal = F.col("next_cursor").isNull() | (F.col("next_cursor") == "")
    per_run = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min(F.when(terminal, F.col("page_no"))).alias("_last"))
    used = (pages.join(per_run.select("run_id", "_last"), "run_id")
            .filter(F.col("page_no") <= F.col("_last"))
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("used_pages"),
                                   F.sum(F.coalesce(F.size("items"), F.lit(0))).alias("items")))
    return (per_run.join(used, "run_id", "left")
            .select("run_id", F.col("pages").cast("bigint"),
                    F.col("_last").isNotNull().alias("complete"),
                    F.coalesce("used_pages", F.lit(0)).cast("bigint").alias("used_pages"),
                    (F.col("pages") - F.coalesce("used_pages", F.lit(0))).cast("bigint")
                    .alias("ignored_pages"),
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items")))


def crawl_items(pages: DataFrame) -> DataFrame:
    """(run_id, page_no, pos, id, session_id, prenom, nom, email).

    Only the five allowed trainee fields leave this function.
    """
    used = (pages.join(last_pages(pages), "run_id")
            .filter(F.col("page_no") <= F.col("last_page")))
    exploded = used.select("run_id", "page_no",
                           F.posexplode("items").alias("pos", "item"))
    return exploded.select("run_id", "page_no", F.col("pos").cast("int").alias("pos"),
                           *[F.col(f"item.{f}").alias(f) for f in ALLOWED_TRAINEE_FIELDS])


def crawl_page_gaps(pages: DataFrame) -> DataFrame:
    """(run_id, page_no) for pages missing before a run's last page.

    Trainees on a missing page would be lost without any other sign. Each
    run's expected page numbers (1 up to its last page) are generated next to
    the run and compared with the saved ones; runs without a last page give
    no rows (their crawl is incomplete anyway).
    """
    expected = last_pages(pages).select(
        "run_id", F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("page_no"))
    return expected.join(pages.select("run_id", "page_no"), ["run_id", "page_no"], "left_anti")
