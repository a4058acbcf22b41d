"""Feedback records: cleaning, validation, the keyed table and retention.

Raw CSV records are converted in one projection that also lists the reasons
a record is rejected, so valid and rejected records always partition the
input. Valid records merge on (session_id, stagiaire_email, date_saisie):
the last record in load order gives the values, the first one fixes the id
and created_at. A record without an email never matches a key (each forms its
own row), unless the idempotent mode matches it by its originating file and
line.

Ids follow the load order of each row's first record. They are assigned per
source file plus an offset of earlier files' counts, so no step numbers all
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formaflow import schema as S
from formaflow.functions import blank_to_null, email_digest, plain_int, strict_date
from formaflow.operators.rules import reasons
from formaflow.operators.sequence import number_in_order
from formaflow.runtime import materialize

RAW_FIELDS = ["session_id", "stagiaire_email", "date_saisie", "note_globale", "commentaire"]
KEY = ["session_id", "stagiaire_email", "date_saisie"]
RATINGS = [1, 2, 3, 4, 5]
VALID_COLUMNS = ["source_csv", "line", "received_at", "session_id", "stagiaire_email",
                 "date_saisie", "note_globale", "commentaire"]
# Stored rows carry the file and line of the record that created them, so a
# row without an email can be matched again on reload (idempotent mode).
STORED_COLUMNS = S.FEEDBACKS_TABLE_COLUMNS + ["origin_csv", "origin_line"]
STORED_TYPES = ("id bigint, session_id bigint, stagiaire_email string, date_saisie date, note_globale int, commentaire string,"
                " source_csv string, created_at timestamp_ntz, origin_csv string, origin_line bigint")
# What a stored row keeps for good, besides its key.
STORED_ONCE = ["id", "created_at", "origin_csv", "origin_line"]
# Rows are numbered in blocks of this many lines of one file, so even a file
# holding a large share of all records is numbered by many tasks.
LINE_BLOCK = 1 << 16


def distinct_records(rows: DataFrame) -> DataFrame:
    """Rows with equal (source_csv, line) are copies of one record.

    Only these two columns tell copies apart, so columns that a query does not
    return are pruned before the shuffle.
    """
    return rows.dropDuplicates(["source_csv", "line"])


def staged_records(rows: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Records with cleaned values, ``short`` and ``errors``.

    Copies of a record are removed unless ``keep_copies`` is set, for callers
    on which copies have no effect (the keyed merge).
    """
    short = F.lit(False)
    for f in RAW_FIELDS:
        short = short | F.col(f).isNull()
    session_id = plain_int("session_id", "bigint")
    date_saisie = strict_date("date_saisie")
    note = plain_int("note_globale", "int")
    errors = reasons([
        ("short", short),
        ("session_id", F.col("session_id").isNotNull() & session_id.isNull()),
        ("date_saisie", F.col("date_saisie").isNotNull() & date_saisie.isNull()),
        ("note_globale", F.col("note_globale").isNotNull()
         & ~F.coalesce(note.isin(RATINGS), F.lit(False))),
    ])
    records = rows.select(
        "source_csv", "line", "received_at",
        session_id.alias("session_id"),
        blank_to_null("stagiaire_email").alias("stagiaire_email"),
        date_saisie.alias("date_saisie"),
        note.alias("note_globale"),
        blank_to_null("commentaire").alias("commentaire"),
        short.alias("short"),
        errors.alias("errors"))
    return records if keep_copies else distinct_records(records)


def feedback_clean(rows: DataFrame) -> DataFrame:
    return staged_records(rows).drop("errors")


def _without_errors() -> F.Column:
    """Whether a staged record has no errors, told by its values so that no reasons are built for it."""
    return (~F.col("short") & F.col("session_id").isNotNull() & F.col("date_saisie").isNotNull()
            & F.coalesce(F.col("note_globale").isin(RATINGS), F.lit(False)))


def valid_records(staged: DataFrame) -> DataFrame:
    return staged.filter(_without_errors()).select(*VALID_COLUMNS)


def rejected_records(staged: DataFrame, *others: str) -> DataFrame:
    """(source_csv, line, errors) and the ``others`` named: no raw value leaves this function."""
    return staged.filter(~_without_errors()).select("source_csv", "line", *others, "errors")


# The order in which files load: by name, or as they arrive.
BY_NAME = ("source_csv",)
BY_ARRIVAL = ("received_at", "source_csv")
# A record's number is its file's number times 2 to this power, plus its line.
LINE_BITS = 40


def load_files(rows: DataFrame, order: tuple[str, ...] = BY_NAME) -> DataFrame:
    """(source_csv, received_at, file_no) for each file that records came in, numbered in load order."""
    # One row for each file: numbered by one task, and small enough for every task.
    files = rows.groupBy("source_csv").agg(F.min("received_at").alias("received_at"))
    return files.withColumn("file_no", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def _numbered_records(valid: DataFrame, files: DataFrame) -> DataFrame:
    """Records with their number in load order as ``_record``; copies share it."""
    number = F.shiftleft("file_no", LINE_BITS) + F.col("line")
    return valid.join(F.broadcast(files.select("source_csv", "file_no")), "source_csv").withColumn("_record", number)


def _keyed_rows(valid: DataFrame) -> DataFrame:
    """One row per complete key: last values, first record, first file time."""
    by = F.struct("source_csv", "line")
    return (valid.filter(F.col("stagiaire_email").isNotNull())
            .groupBy(*KEY).agg(
                F.max_by(F.struct("note_globale", "commentaire", "source_csv"), by).alias("_last"),
                F.min_by(F.struct("source_csv", "line", "received_at"), by).alias("_first"))
            .select(*KEY, "_last.*", F.col("_first.source_csv").alias("origin_csv"),
                    F.col("_first.line").alias("origin_line"),
                    F.col("_first.received_at").alias("created_at")))


def _anonymous_rows(valid: DataFrame) -> DataFrame:
    """Each record without an email is a row of its own."""
    return (valid.filter(F.col("stagiaire_email").isNull())
            .select(*KEY, "note_globale", "commentaire", "source_csv",
                    F.col("source_csv").alias("origin_csv"), F.col("line").alias("origin_line"),
                    F.col("received_at").alias("created_at")))


def unnumbered_rows(valid: DataFrame, with_copies: bool = False) -> DataFrame:
    """Stored rows without ids; (origin_csv, origin_line) identifies a row.

    Reports that never show ids read these and skip the numbering. With
    ``with_copies`` the records may still hold copies: the keyed rows take a
    first and a last record, which copies do not change, and only the records
    without an email (a small share) are made distinct.
    """
    anonymous = valid.filter(F.col("stagiaire_email").isNull())
    if with_copies:
        anonymous = distinct_records(anonymous)
    return _keyed_rows(valid).unionByName(_anonymous_rows(anonymous))


def _row_records(records: DataFrame) -> DataFrame:
    """The rows that records make: one for each complete key and each record without an email.

    ``_record`` is the last record of a row, which gives its values, and ``_first``
    its first. Both are numbers, so Spark finds them by hashing and sorts nothing.
    Copies of a record make no difference.
    """
    own = F.when(F.col("stagiaire_email").isNull(), F.col("_record")).alias("_own")
    return (records.groupBy(*KEY, own).agg(F.max("_record").alias("_last"), F.min("_record").alias("_first"))
            .withColumnRenamed("_last", "_record"))


def _new_rows(rows: DataFrame, files: DataFrame, start: int) -> DataFrame:
    """Ids from ``start`` + 1 in order of the rows' first records, and where and when these came."""
    blocks = rows.select("_record", "_first", (F.col("_first") - F.pmod("_first", F.lit(LINE_BLOCK))).alias("_block"))
    origin = files.select(F.col("source_csv").alias("origin_csv"), F.col("received_at").alias("created_at"), "file_no")
    return (number_in_order(blocks, ["_block"], ["_first"], "id", start)
            .withColumn("file_no", F.shiftright("_first", LINE_BITS)).join(F.broadcast(origin), "file_no")
            .withColumn("origin_line", F.col("_first") - F.shiftleft("file_no", LINE_BITS))
            .select("_record", *STORED_ONCE))


def _with_values(rows: DataFrame, records: DataFrame, with_copies: bool = True) -> DataFrame:
    """Stored rows with the key and values of their last record. Texts are shuffled once, and evenly."""
    values = records.select("_record", *KEY, "note_globale", "commentaire", "source_csv")
    if with_copies:
        values = values.repartition("_record").dropDuplicates(["_record"])
    return rows.join(values, "_record").select(*STORED_COLUMNS)


def stored_rows(valid: DataFrame, start: int = 0, with_copies: bool = False, files: DataFrame | None = None) -> DataFrame:
    """The feedback table built from valid records, with origin columns; ids
    number the rows in (origin_csv, origin_line) order.

    Rows are found and numbered by the numbers of their records alone, and
    their values join them at the end. ``files`` are the records' ``load_files``,
    for callers that have them at less cost than from valid records.
    """
    files = load_files(valid) if files is None else files
    records = _numbered_records(valid, files)
    rows = materialize(_row_records(records).select("_record", "_first"))
    return _with_values(_new_rows(rows, files, start), records, with_copies)


def feedbacks_table(valid: DataFrame) -> DataFrame:
    return stored_rows(valid).select(*S.FEEDBACKS_TABLE_COLUMNS)


def ingest_counts(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Per file: read, valid, rejected, inserted (started a row), updated."""
    per_file = staged.groupBy("source_csv").agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(_without_errors()).alias("valid"),
        F.count_if(~_without_errors()).alias("rejected"))
    inserted = stored.groupBy(F.col("origin_csv").alias("source_csv")).agg(
        F.count(F.lit(1)).alias("inserted"))
    return (per_file.join(inserted, "source_csv", "left")
            .select("source_csv", F.col("read").cast("bigint"), F.col("valid").cast("bigint"),
                    F.col("rejected").cast("bigint"),
                    F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                    (F.col("valid") - F.coalesce("inserted", F.lit(0))).cast("bigint")
                    .alias("updated")))


def _batch_rows(stored: DataFrame, records: DataFrame, files: DataFrame, idempotent: bool = False) -> DataFrame:
    """The rows that a batch makes, by their records, each with the stored row that it changes, if any, as ``_stored``.

    The rows are written, as the new ones among them are counted, numbered and returned.
    """
    rows = _row_records(records)
    has_email = F.col("stagiaire_email").isNotNull()
    known = F.struct(*STORED_ONCE).alias("_stored")
    by_key = stored.filter(has_email).select(*KEY, known)
    found = ["_record", "_first", "_stored"]
    if not idempotent:
        return materialize(rows.join(by_key, KEY, "left").select(*found))
    rows = materialize(rows)
    number = F.shiftleft("file_no", LINE_BITS) + F.col("origin_line")
    by_origin = (stored.filter(~has_email).join(F.broadcast(files.select(F.col("source_csv").alias("origin_csv"), "file_no")), "origin_csv")
                 .select(number.alias("_first"), known))
    return materialize(rows.filter(has_email).join(by_key, KEY, "left").select(*found)
                       .unionByName(rows.filter(~has_email).join(by_origin, "_first", "left").select(*found)))


def _changes(rows: DataFrame, records: DataFrame, files: DataFrame, last_id: int) -> DataFrame:
    """Stored rows with the batch's values, and new rows with ids from ``last_id`` + 1."""
    new = _new_rows(rows.filter(F.col("_stored").isNull()), files, last_id)
    updated = rows.filter(F.col("_stored").isNotNull()).select("_record", "_stored.*")
    return _with_values(new.unionByName(updated), records)


def changed_by_batch(stored: DataFrame, valid: DataFrame, last_id: int) -> DataFrame:
    """The rows that a batch in arrival order adds to a stored table or gives new values.

    A stored row keeps its key and its ``STORED_ONCE`` columns and takes all others
    from the batch, so ``stored`` needs only those.
    """
    files = load_files(valid, BY_ARRIVAL)
    records = _numbered_records(valid, files)
    return _changes(_batch_rows(stored, records, files), records, files, last_id)


def merge_batch(target: DataFrame, valid: DataFrame, next_id: int,
                idempotent: bool = False, files: DataFrame | None = None) -> DataFrame:
    """Merge valid records into a stored table (with origin columns).

    Rows of ``target`` whose key (or, in idempotent mode, whose origin for rows
    without email) appears in the batch take the batch's last values and keep
    id and created_at. Other batch rows are added with ids from ``next_id`` + 1
    in load order of their first record. Rows without an email never match in
    the default mode, so each reload adds them again. ``files`` is as in ``stored_rows``.
    """
    files = load_files(valid) if files is None else files
    records = _numbered_records(valid, files)
    rows = _batch_rows(target, records, files, idempotent)
    touched = rows.filter(F.col("_stored").isNotNull()).select("_stored.id")
    # Found by ids alone and stored: if few rows stay as they are, the texts of the others are not shuffled.
    left = materialize(target.select("id").join(touched, "id", "left_anti"))
    untouched = target.select(*STORED_COLUMNS).join(left, "id", "left_semi")
    return untouched.unionByName(_changes(rows, records, files, next_id))


# -- retention ---------------------------------------------------------------

# Days after entry until a comment is erased, and until an email is replaced by its digest.
COMMENT_DAYS = 30
EMAIL_DAYS = 180

def purge_comments(df: DataFrame, as_of: str) -> DataFrame:
    """Comment set to NULL where date_saisie < as_of - 30 days; rows kept."""
    old = F.col("date_saisie") < F.date_sub(F.lit(as_of).cast("date"), COMMENT_DAYS)
    return df.withColumn("commentaire", F.when(old, F.lit(None).cast("string"))
                         .otherwise(F.col("commentaire")))


def email_is_old(as_of: str) -> F.Column:
    return F.col("date_saisie") < F.date_sub(F.lit(as_of).cast("date"), EMAIL_DAYS)


def pseudonymize(df: DataFrame, condition: F.Column) -> DataFrame:
    """Replace emails holding '@' by their digest where ``condition`` holds.

    Idempotent: a digest holds no '@'.
    """
    email = F.col("stagiaire_email")
    return df.withColumn("stagiaire_email",
                         F.when(condition & email.contains("@"), email_digest(email))
                         .otherwise(email))


def pseudonymize_emails(df: DataFrame, as_of: str) -> DataFrame:
    return pseudonymize(df, email_is_old(as_of))


def retention_metrics(as_of: str) -> list[F.Column]:
    """Aggregates over unretained rows: comments that purge would erase, emails that would be hashed."""
    return [F.count_if((F.col("date_saisie") < F.date_sub(F.lit(as_of).cast("date"), COMMENT_DAYS))
                       & F.col("commentaire").isNotNull()).cast("bigint").alias("comments_purged"),
            F.count_if(email_is_old(as_of) & F.col("stagiaire_email").contains("@"))
            .cast("bigint").alias("emails_hashed")]


def retention_counts(df: DataFrame, as_of: str) -> DataFrame:
    """The ``retention_metrics`` of the table, as one row."""
    return df.agg(*retention_metrics(as_of))


def month_may_change(month: str, as_of: str, since: str | None = None) -> F.Column:
    """Whether retention can change rows of the calendar month that starts on the date in column ``month``.

    ``since`` is the as_of date of an earlier run on the same rows: months that
    lie wholly before its cutoffs are done.
    """
    def reached(days: int) -> F.Column:
        cutoff, done = (F.date_sub(F.lit(day).cast("date"), days) for day in (as_of, since or as_of))
        old = F.col(month) < cutoff
        return old & (F.col(month) >= F.trunc(done, "month")) if since else old

    return reached(COMMENT_DAYS) | reached(EMAIL_DAYS)


def retain(df: DataFrame, as_of: str) -> DataFrame:
    """Purge then pseudonymise with one as_of date."""
    return pseudonymize_emails(purge_comments(df, as_of), as_of)


def retain_records(valid: DataFrame, as_of: str) -> DataFrame:
    """The same rules applied to incoming records before they merge."""
    return retain(valid, as_of)


def key_clashes(df: DataFrame) -> DataFrame:
    """Complete keys held by more than one stored row."""
    return (df.filter(F.col("stagiaire_email").isNotNull()).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))
