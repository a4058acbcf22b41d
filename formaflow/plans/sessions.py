"""Sessions, clients and trainees from saved API runs.

Each collection run saved one sessions response and a trainee crawl. Runs
apply in (fetched_at, run_id) order, each all or nothing. A run is accepted
when its own items and crawl are valid and, against the tables left by the
accepted runs before it, no session code is held by two ids and every
trainee names a known session.

Because a run's acceptance depends only on earlier accepted runs, the set of
accepted runs is the unique fixed point of "accept the runs that pass given
the current accepted set". Starting from the runs that pass their own checks,
each round re-evaluates every run in parallel, with window sweeps per session
code and per session id instead of a loop over runs; after k rounds at least
the first k runs are settled, and in practice two or three rounds suffice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formaflow import schema as S
from formaflow.functions import registration_number, strict_date
from formaflow.operators.keyed import last_per_key
from formaflow.operators.rules import ordered_reasons, reasons
from formaflow.operators.upsert import upsert
from formaflow.operators.versions import version_history
from formaflow.runtime import materialize
from formaflow.sources.crawl import crawl_items

SESSION_FIELDS = ["id", "code", "titre", "client_id", "client_raison_sociale",
                  "date_debut", "date_fin", "duree_heures", "places_max"]
TRAINEE_REQUIRED = ["id", "session_id", "prenom", "nom", "email"]
SESSION_VALUES = ["code", "titre", "client_id", "date_debut", "date_fin",
                  "duree_heures", "places_max"]


def session_item_errors(items: DataFrame) -> DataFrame:
    """(run_id, pos, errors) for each invalid item; raw values never appear."""
    missing = F.lit(False)
    for f in SESSION_FIELDS:
        missing = missing | F.col(f).isNull()
    bad_date = F.lit(False)
    for f in ["date_debut", "date_fin"]:
        bad_date = bad_date | (F.col(f).isNotNull() & strict_date(f).isNull())
    code_len = F.length("code")
    errors = reasons([
        ("missing", missing),
        ("date", bad_date),
        ("code", (code_len < S.CODE_MIN) | (code_len > S.CODE_MAX)),
        ("duree_heures", F.col("duree_heures") < 1),
        ("places_max", F.col("places_max") < 1),
    ])
    return (items.select("run_id", "pos", errors.alias("errors"))
            .filter(F.size("errors") > 0))


def trainee_item_errors(crawl: DataFrame) -> DataFrame:
    """(run_id, page_no, pos, missing) for crawl items lacking required fields."""
    missing = ordered_reasons([(f, F.col(f).isNull()) for f in TRAINEE_REQUIRED])
    return (crawl.select("run_id", "page_no", "pos", missing.alias("missing"))
            .filter(F.size("missing") > 0))


def run_clients(items: DataFrame) -> DataFrame:
    """Per (run_id, client_id): the name of the run's last item for the client."""
    named = last_per_key(items.filter(F.col("client_id").isNotNull()),
                         ["run_id", "client_id"], ["pos"], ["client_raison_sociale"])
    return named.select("run_id", "client_id",
                        F.col("client_raison_sociale").alias("raison_sociale"),
                        registration_number("client_id").alias("siret"))


def gate_emails(crawl: DataFrame, items: DataFrame) -> DataFrame:
    """Crawl items with ``email`` kept only if their session is active in the run.

    Active: an item of the same run's response has the session id and a valid
    end date on or after the date of the run's fetched_at. The session set is
    a small distinct aggregate, joined (broadcast when small) on
    (run_id, session_id), so a hot session does not multiply rows.
    """
    active = (items.select("run_id", "id", strict_date("date_fin").alias("_fin"),
                           F.to_date("fetched_at").alias("_as_of"))
              .filter(F.col("id").isNotNull() & (F.col("_fin") >= F.col("_as_of")))
              .select("run_id", F.col("id").alias("session_id"), F.lit(True).alias("_active"))
              .distinct())
    return (crawl.join(active, ["run_id", "session_id"], "left")
            .withColumn("email", F.when(F.col("_active"), F.col("email")))
            .drop("_active"))


@dataclass
class RunState:
    """Per-run outcome of session ingestion and the evidence behind it."""

    runs: DataFrame          # run_id, fetched_at, seq, items, trainees, accepted
    code_conflicts: DataFrame  # run_id, code, ids
    missing_sessions: DataFrame  # run_id, session_id, rows


class SessionRuns:
    """Acceptance of session runs and the tables they produce.

    All static facts (validity of items and crawls, bounds) are computed once
    and checkpointed; the fixed-point rounds work on compact per-run tables.

    ``stored`` holds the tables (clients_table, sessions_table, trainees_table)
    that earlier runs left. The given runs are then judged against them and
    merged into them; the earlier runs themselves are not needed.
    """

    def __init__(self, items: DataFrame, pages: DataFrame, max_rounds: int | None = None,
                 stored: Mapping[str, DataFrame] | None = None):
        self.items = items
        self.pages = pages
        self.crawl = crawl_items(pages)
        self.max_rounds = max_rounds
        self.stored = stored
        self._state: RunState | None = None

    # -- static facts -------------------------------------------------
    def _runs(self) -> DataFrame:
        runs = self.items.groupBy("run_id").agg(
            F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("items"))
        # Runs are compared, sorted and joined by this pair wherever their order matters.
        return runs.withColumn("seq", F.struct("fetched_at", "run_id"))

    def _static(self, runs: DataFrame) -> DataFrame:
        item_bad = session_item_errors(self.items).groupBy("run_id").agg(
            F.count(F.lit(1)).alias("_bad_items"))
        too_long = F.lit(False)
        for c, n in S.SESSION_BOUNDS.items():
            too_long = too_long | (F.length(c) > n)
        item_long = (self.items.filter(too_long).groupBy("run_id")
                     .agg(F.count(F.lit(1)).alias("_long_items")))
        crawl_long = F.lit(False)
        for c, n in S.TRAINEE_BOUNDS.items():
            crawl_long = crawl_long | (F.length(c) > n)
        crawl_bad_cond = crawl_long
        for f in TRAINEE_REQUIRED:
            crawl_bad_cond = crawl_bad_cond | F.col(f).isNull()
        crawl_sizes = self.crawl.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("_crawl_items"),
            F.count_if(crawl_bad_cond).alias("_bad_crawl"))
        complete = (self.pages.filter(F.col("next_cursor").isNull() | (F.col("next_cursor") == ""))
                    .select("run_id").distinct().withColumn("_complete", F.lit(True)))
        out = (runs.join(item_bad, "run_id", "left").join(item_long, "run_id", "left")
               .join(crawl_sizes, "run_id", "left").join(complete, "run_id", "left"))
        ok = ((F.coalesce("_bad_items", F.lit(0)) == 0) & (F.coalesce("_long_items", F.lit(0)) == 0)
              & F.coalesce("_complete", F.lit(False)) & (F.coalesce("_bad_crawl", F.lit(0)) == 0))
        return out.select(
            "run_id", "fetched_at", "seq", F.col("items").cast("bigint"),
            F.when(F.coalesce("_complete", F.lit(False)), F.coalesce("_crawl_items", F.lit(0)))
            .otherwise(0).cast("bigint").alias("trainees"),
            ok.alias("static_ok"))

    # -- one round ----------------------------------------------------
    @staticmethod
    def _evaluate(accepted: DataFrame, run_codes: DataFrame, run_ids: DataFrame,
                  crawl_refs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Code conflicts and missing sessions of every run, given the accepted set.

        ``accepted``: (seq) of accepted runs. ``run_codes``: (seq, id, code),
        one row per id of a run. ``run_ids``: (seq, id) of every item id.
        ``crawl_refs``: (seq, session_id, rows).
        """
        acc = accepted.select("seq")
        versions = run_codes.join(acc, "seq")
        by_id = Window.partitionBy("id").orderBy("seq")
        versions = versions.select(
            "id", "seq", "code",
            F.lag("code").over(by_id).alias("_prev"),
            F.lead("code").over(by_id).alias("_next"),
            F.lead("seq").over(by_id).alias("_next_seq"))
        # +1 when an id starts holding a code, -1 when it stops holding it.
        starts = versions.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("code"))) \
            .select("code", "seq", F.lit(1).alias("delta"))
        stops = versions.filter(F.col("_next_seq").isNotNull() & (F.col("_next") != F.col("code"))) \
            .select("code", F.col("_next_seq").alias("seq"), F.lit(-1).alias("delta"))
        queries = run_codes.select("code", "seq").distinct().withColumn("delta", F.lit(0))
        # Queries sort before events of the same run: only earlier runs count.
        sweep = (starts.withColumn("_kind", F.lit(1)).unionByName(stops.withColumn("_kind", F.lit(1)))
                 .unionByName(queries.withColumn("_kind", F.lit(0))))
        by_code = Window.partitionBy("code").orderBy("seq", "_kind").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        holders = (sweep.withColumn("_held", F.sum("delta").over(by_code))
                   .filter(F.col("_kind") == 0).select("code", "seq", F.col("_held").alias("held")))
        # Each run id's code as left by earlier accepted runs.
        asof = (versions.select("id", "seq", "code", F.lit(1).alias("_kind"))
                .unionByName(run_codes.select("id", "seq", F.lit(None).cast("string").alias("code"),
                                              F.lit(0).alias("_kind"))))
        by_id_upto = Window.partitionBy("id").orderBy("seq", "_kind").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        before = (asof.withColumn("_before", F.last("code", ignorenulls=True).over(by_id_upto))
                  .filter(F.col("_kind") == 0).filter(F.col("_before").isNotNull())
                  .groupBy("seq", F.col("_before").alias("code"))
                  .agg(F.count(F.lit(1)).alias("moved")))
        in_run = run_codes.groupBy("seq", "code").agg(F.count(F.lit(1)).alias("own"))
        conflicts = (in_run.join(holders, ["code", "seq"], "left")
                     .join(before, ["code", "seq"], "left")
                     .select("seq", "code", (F.col("own") + F.coalesce("held", F.lit(0))
                                             - F.coalesce("moved", F.lit(0))).alias("ids"))
                     .filter(F.col("ids") > 1))
        # Trainees must name a session of this run or of an earlier accepted run.
        first_seen = (run_ids.join(acc, "seq").groupBy("id")
                      .agg(F.min("seq").alias("_first")))
        missing = (crawl_refs.join(run_ids.withColumnRenamed("id", "session_id"),
                                   ["seq", "session_id"], "left_anti")
                   .join(first_seen.withColumnRenamed("id", "session_id"), "session_id", "left")
                   .filter(F.col("_first").isNull() | (F.col("_first") >= F.col("seq")))
                   .select("seq", "session_id", "rows"))
        return conflicts, missing

    def state(self) -> RunState:
        if self._state is not None:
            return self._state
        runs = materialize(self._static(self._runs()))
        seqs = runs.select("run_id", "seq")
        keyed_items = self.items.join(seqs, "run_id")
        run_codes = last_per_key(
            keyed_items.filter(F.col("id").isNotNull() & F.col("code").isNotNull()),
            ["seq", "id"], ["pos"], ["code"])
        run_ids = keyed_items.filter(F.col("id").isNotNull()).select("seq", "id").distinct()
        always = runs.select("seq").limit(0)
        if self.stored is not None:
            # The stored sessions count as one accepted run before all others.
            first = F.struct(F.lit("1970-01-01").cast("timestamp_ntz").alias("fetched_at"),
                             F.lit(0).cast("bigint").alias("run_id")).alias("seq")
            sessions = self.stored["sessions_table"]
            run_codes = run_codes.unionByName(sessions.select(first, "id", "code"))
            run_ids = run_ids.unionByName(sessions.select(first, "id"))
            always = runs.sparkSession.range(1).select(first)
        run_codes, run_ids = materialize(run_codes), materialize(run_ids)
        crawl_refs = materialize(
            self.crawl.filter(F.col("session_id").isNotNull()).join(seqs, "run_id")
            .groupBy("seq", "session_id").agg(F.count(F.lit(1)).alias("rows")))
        accepted = materialize(runs.filter("static_ok").select("seq").unionByName(always))
        rounds = self.max_rounds or (runs.count() + 1)
        for _ in range(rounds):
            conflicts, missing = self._evaluate(accepted, run_codes, run_ids, crawl_refs)
            blocked = (conflicts.select("seq").unionByName(missing.select("seq")).distinct())
            nxt = materialize(runs.filter("static_ok").select("seq")
                              .join(blocked, "seq", "left_anti").unionByName(always))
            same = (nxt.join(accepted, "seq", "left_anti").limit(1).count() == 0
                    and accepted.join(nxt, "seq", "left_anti").limit(1).count() == 0)
            accepted = nxt
            if same:
                break
        else:
            raise RuntimeError("run acceptance did not settle")
        conflicts, missing = self._evaluate(accepted, run_codes, run_ids, crawl_refs)
        flagged = runs.join(accepted.withColumn("accepted", F.lit(True)), "seq", "left").select(
            "run_id", "fetched_at", "seq", "items", "trainees",
            F.coalesce("accepted", F.lit(False)).alias("accepted"))
        self._state = RunState(
            runs=materialize(flagged),
            code_conflicts=conflicts.join(seqs, "seq").select("run_id", "code",
                                                              F.col("ids").cast("bigint")),
            missing_sessions=missing.join(seqs, "seq").select("run_id", "session_id",
                                                              F.col("rows").cast("bigint")))
        return self._state

    # -- results --------------------------------------------------------
    def accepted_runs(self) -> DataFrame:
        return self.state().runs.filter("accepted").select("run_id", "fetched_at", "seq")

    def ingest_report(self) -> DataFrame:
        return self.state().runs.select("run_id", "fetched_at", "accepted", "items", "trainees")

    def accepted_items(self) -> DataFrame:
        return self.items.drop("fetched_at").join(self.accepted_runs(), "run_id")

    def _merged(self, name: str, new: DataFrame) -> DataFrame:
        """``new`` rows merged into the stored table of that name, which keeps its first created_at."""
        if self.stored is None:
            return new
        values = [c for c in new.columns if c not in ("id", "created_at")]
        return upsert(self.stored[name].select(*new.columns), new, ["id"], ["created_at"], values, ["created_at"])

    def sessions_table(self) -> DataFrame:
        items = self.accepted_items().filter(F.col("id").isNotNull())
        values = F.struct(
            F.col("code"), F.col("titre"), F.col("client_id"),
            strict_date("date_debut").alias("date_debut"), strict_date("date_fin").alias("date_fin"),
            F.col("duree_heures").try_cast("int").alias("duree_heures"),
            F.col("places_max").try_cast("int").alias("places_max"))
        agg = items.groupBy("id").agg(
            F.max_by(values, F.struct("seq", "pos")).alias("_v"),
            F.min("fetched_at").alias("created_at"))
        return self._merged("sessions_table", agg.select("id", "_v.*", "created_at"))

    def clients_table(self) -> DataFrame:
        items = self.accepted_items().filter(F.col("client_id").isNotNull())
        agg = items.groupBy("client_id").agg(
            F.max_by("client_raison_sociale", F.struct("seq", "pos")).alias("raison_sociale"),
            F.min("fetched_at").alias("created_at"))
        return self._merged("clients_table", agg.select(
            F.col("client_id").alias("id"), registration_number("client_id").alias("siret"),
            "raison_sociale", "created_at"))

    def gated_crawl(self) -> DataFrame:
        return gate_emails(self.crawl, self.items)

    def trainees_table(self) -> DataFrame:
        gated = self.gated_crawl().join(self.accepted_runs(), "run_id").filter(
            F.col("id").isNotNull())
        agg = gated.groupBy("id").agg(
            F.max_by(F.struct("session_id", "prenom", "nom", "email"),
                     F.struct("seq", "page_no", "pos")).alias("_v"),
            F.min("fetched_at").alias("created_at"))
        return self._merged("trainees_table", agg.select("id", "_v.*", "created_at"))

    def session_history(self) -> DataFrame:
        items = self.accepted_items().filter(F.col("id").isNotNull())
        values = [F.col("code"), F.col("titre"), F.col("client_id"),
                  strict_date("date_debut").alias("date_debut"),
                  strict_date("date_fin").alias("date_fin"),
                  F.col("duree_heures").try_cast("int").alias("duree_heures"),
                  F.col("places_max").try_cast("int").alias("places_max")]
        per_run = items.groupBy("id", "seq", "fetched_at").agg(
            F.max_by(F.struct(*values), F.col("pos")).alias("_v")).select(
            "id", "seq", "fetched_at", "_v.*")
        return version_history(per_run, "id", ["seq"], SESSION_VALUES, "fetched_at").select(
            "id", "version", *SESSION_VALUES, "valid_from", "valid_to")

    def client_name_history(self) -> DataFrame:
        per_run = (run_clients(self.items).join(self.accepted_runs(), "run_id")
                   .select("client_id", "seq", "fetched_at", "raison_sociale"))
        return version_history(per_run, "client_id", ["seq"], ["raison_sociale"],
                               "fetched_at").select("client_id", "version", "raison_sociale",
                                                    "valid_from", "valid_to")

    def trainee_moves(self) -> DataFrame:
        crawl = self.crawl.join(self.accepted_runs(), "run_id").filter(F.col("id").isNotNull())
        per_run = crawl.groupBy("id", "run_id", "seq", "fetched_at").agg(
            F.max_by("session_id", F.struct("page_no", "pos")).alias("session_id"))
        w = Window.partitionBy("id").orderBy("seq")
        return (per_run.withColumn("from_session", F.lag("session_id").over(w))
                .withColumn("_had", F.lag("seq").over(w).isNotNull())
                .filter(F.col("_had") & ~F.col("session_id").eqNullSafe(F.col("from_session")))
                .select("id", "from_session", F.col("session_id").alias("to_session"),
                        "run_id", "fetched_at"))
