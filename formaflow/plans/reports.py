"""Reports over the stored tables.

Feedback reports take the stored rows with their origin (file, line), which
orders rows exactly as their ids do, so they need not number the rows.

Counts per session are aggregated before any join, so a session holding a
large share of trainees or feedback costs one row in the join. Top-k reports
sort with a unique tie-breaker and become a single TakeOrderedAndProject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formaflow import schema as S
from formaflow.operators.running import running_total


def _trainee_counts(trainees: DataFrame) -> DataFrame:
    return trainees.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n"))


def top_sessions(sessions: DataFrame, trainees: DataFrame, k: int = 10) -> DataFrame:
    """Sessions starting July to September of any year, most trainees first."""
    summer = sessions.filter(F.month("date_debut").between(7, 9))
    counted = summer.join(_trainee_counts(trainees).withColumnRenamed("session_id", "id"),
                          "id", "left")
    return (counted.select("code", "titre", "date_debut",
                           F.coalesce("_n", F.lit(0)).cast("bigint").alias("nb_stagiaires"), "id")
            .orderBy(F.desc("nb_stagiaires"), F.desc("date_debut"), F.asc("id"))
            .limit(k).drop("id"))


def trainees_per_session(sessions: DataFrame, clients: DataFrame, trainees: DataFrame) -> DataFrame:
    """Trainee count per (title, client name), zeros included."""
    named = sessions.join(clients.select(F.col("id").alias("client_id"),
                                         F.col("raison_sociale").alias("client")), "client_id")
    counted = named.join(_trainee_counts(trainees).withColumnRenamed("session_id", "id"),
                         "id", "left")
    return (counted.groupBy("titre", "client")
            .agg(F.sum(F.coalesce("_n", F.lit(0))).cast("bigint").alias("nb_stagiaires"))
            .orderBy(F.desc("nb_stagiaires"), "titre", "client"))


def active_contracts(contracts: DataFrame, clients: DataFrame) -> DataFrame:
    """Count and exact total of contracts whose statut is exactly 'actif'."""
    per_client = (contracts.filter(F.col("statut") == "actif").groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("montant_ht").alias("_sum")))
    named = per_client.join(clients.select(F.col("id").alias("client_id"), "raison_sociale"),
                            "client_id")
    return (named.groupBy("raison_sociale")
            .agg(F.sum("_n").cast("bigint").alias("nb_contrats_actifs"),
                 F.sum("_sum").cast(S.AMOUNT_SUM).alias("montant_total_ht"))
            .orderBy(F.desc("nb_contrats_actifs"), "raison_sociale"))


def recent_feedbacks(feedbacks: DataFrame, as_of: str, k: int = 50) -> DataFrame:
    """Rows loaded after as_of - 7 days (no upper bound), newest load first."""
    since = F.lit(as_of).cast("timestamp_ntz") - F.expr("INTERVAL 7 DAYS")
    return (feedbacks.filter(F.col("created_at") > since)
            .orderBy(F.desc("created_at"), F.desc("origin_csv"), F.desc("origin_line")).limit(k)
            .select("session_id", "stagiaire_email", "note_globale", "commentaire",
                    "date_saisie", "created_at"))


def feedbacks_by_rating(feedbacks: DataFrame, note_min: int = 1, note_max: int = 5,
                        k: int = 50) -> DataFrame:
    """Up to k rows rated in [note_min, note_max], lowest rating, newest entry."""
    return (feedbacks.filter(F.col("note_globale").between(note_min, note_max))
            .orderBy(F.asc("note_globale"), F.desc("date_saisie"), F.asc("origin_csv"),
                     F.asc("origin_line")).limit(k)
            .select("session_id", "note_globale", "commentaire", "source_csv"))


def feedback_lines(rows: DataFrame) -> DataFrame:
    """One text line per row; a NULL comment prints as 'None'."""
    return rows.select(F.concat(
        F.lit("session="), F.col("session_id").cast("string"),
        F.lit(" note="), F.col("note_globale").cast("string"),
        F.lit(" | "), F.coalesce(F.col("commentaire"), F.lit("None")),
        F.lit(" (source: "), F.col("source_csv"), F.lit(")")).alias("line"))


def session_fill_rate(sessions: DataFrame, trainees: DataFrame) -> DataFrame:
    counted = sessions.join(_trainee_counts(trainees).withColumnRenamed("session_id", "id"),
                            "id", "left")
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    return counted.select(F.col("id").alias("session_id"), n.alias("trainees"), "places_max",
                          (n / F.col("places_max")).cast("double").alias("fill_rate"),
                          (n > F.col("places_max")).alias("over_capacity"))


def rating_by_session(feedbacks: DataFrame) -> DataFrame:
    low = F.col("note_globale").isin(1, 2)
    return (feedbacks.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("feedbacks"),
        F.avg("note_globale").cast("double").alias("avg_note"),
        F.count_if(low).cast("bigint").alias("low"))
        .withColumn("share_low", (F.col("low") / F.col("feedbacks")).cast("double")))


def rating_by_client(feedbacks: DataFrame, sessions: DataFrame, clients: DataFrame) -> DataFrame:
    per_session = feedbacks.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("note_globale").alias("_sum"))
    joined = (per_session.join(sessions.select(F.col("id").alias("session_id"), "client_id"),
                               "session_id")
              .join(clients.select(F.col("id").alias("client_id"), "raison_sociale"), "client_id"))
    return joined.groupBy("client_id", "raison_sociale").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("_rows").cast("bigint").alias("feedbacks"),
        (F.sum("_sum") / F.sum("_rows")).cast("double").alias("avg_note"))


def rating_trend_by_quarter(feedbacks: DataFrame) -> DataFrame:
    per_quarter = feedbacks.groupBy(
        F.year("date_saisie").alias("year"), F.quarter("date_saisie").alias("quarter")).agg(
        F.count(F.lit(1)).cast("bigint").alias("feedbacks"),
        F.avg("note_globale").cast("double").alias("avg_note"),
        (F.count_if(F.col("note_globale") == 5) / F.count(F.lit(1))).cast("double")
        .alias("share_top"))
    # One row per calendar quarter with data: a small, bounded table.
    w = Window.orderBy("year", "quarter")
    return per_quarter.withColumn("delta_avg", F.col("avg_note") - F.lag("avg_note").over(w))


def contract_revenue_rollup(contracts: DataFrame) -> DataFrame:
    """Counts and exact totals per (client, year, quarter), per client, and overall.

    The overall row is a global aggregate, so it is present (count 0) even
    when there are no contracts.
    """
    grouped = contracts.rollup(
        "client_id", F.year("date_signature").alias("year"),
        F.quarter("date_signature").alias("quarter")).agg(
        F.count(F.lit(1)).cast("bigint").alias("contracts"),
        F.sum("montant_ht").cast(S.AMOUNT_SUM).alias("total_ht"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "quarter").when(F.col("_g") == 3, "client")
    parts = (grouped.withColumn("level", level).filter(F.col("level").isNotNull())
             .select("level", "client_id", F.col("year").cast("int"), F.col("quarter").cast("int"),
                     "contracts", "total_ht"))
    total = contracts.agg(F.count(F.lit(1)).cast("bigint").alias("contracts"),
                          F.sum("montant_ht").cast(S.AMOUNT_SUM).alias("total_ht")).select(
        F.lit("total").alias("level"), F.lit(None).cast("bigint").alias("client_id"),
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("quarter"),
        "contracts", "total_ht")
    return parts.unionByName(total)


def contract_client_mismatch(contracts: DataFrame, sessions: DataFrame) -> DataFrame:
    return (contracts.join(sessions.select(F.col("id").alias("session_id"),
                                           F.col("client_id").alias("session_client_id")),
                           "session_id")
            .filter(F.col("client_id") != F.col("session_client_id"))
            .select("id", "session_id", "client_id", "session_client_id"))


def trainee_feedback_coverage(sessions: DataFrame, trainees: DataFrame,
                              feedbacks: DataFrame) -> DataFrame:
    fb = feedbacks.groupBy("session_id").agg(
        F.count_distinct("stagiaire_email").alias("_emails"), F.count(F.lit(1)).alias("_rows"))
    out = (sessions.select(F.col("id").alias("session_id"))
           .join(_trainee_counts(trainees), "session_id", "left").join(fb, "session_id", "left"))
    return out.select("session_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("trainees"),
                      F.coalesce("_emails", F.lit(0)).cast("bigint").alias("feedback_emails"),
                      F.coalesce("_rows", F.lit(0)).cast("bigint").alias("feedbacks"))


def client_running_revenue(contracts: DataFrame) -> DataFrame:
    """Each contract with its client's running total in (date, id) order."""
    out = running_total(contracts, ["client_id"], ["date_signature", "id"], "montant_ht", "running_total")
    return out.select("id", "client_id", "date_signature", "montant_ht",
                      F.col("running_total").cast(S.AMOUNT_SUM))


def session_rank_within_client(by_session: DataFrame, sessions: DataFrame) -> DataFrame:
    joined = by_session.join(sessions.select(F.col("id").alias("session_id"), "client_id"),
                             "session_id")
    # One row per rated session: a client's window holds its sessions only.
    w = Window.partitionBy("client_id").orderBy(F.desc("avg_note"))
    return joined.select("client_id", "session_id", "avg_note",
                         F.rank().over(w).cast("int").alias("rank"))


def session_date_order(sessions: DataFrame) -> DataFrame:
    return (sessions.filter(F.col("date_fin") < F.col("date_debut"))
            .select("id", "code", "date_debut", "date_fin",
                    F.datediff("date_debut", "date_fin").cast("int").alias("days")))
