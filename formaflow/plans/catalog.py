"""The domain tables of one data folder, each built once per catalog.

Reports and checks need the same derived tables (the accepted session runs,
the stored feedback table, ...). A catalog builds each on first use and
checkpoints the ones that several steps read, so a query never recomputes a
pipeline twice and a lost executor restarts from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formaflow import schema as S
from formaflow.plans import contracts as C
from formaflow.plans import feedback as FB
from formaflow.plans.sessions import SessionRuns
from formaflow.runtime import materialize
from formaflow.sources import raw
from formaflow.sources.contracts import ELEMENT_COLUMNS, contract_elements_with_flags

STORED = ("clients_table", "sessions_table", "trainees_table", "contracts_table")


class Catalog:
    """Lazily built tables over the raw inputs found under ``root``.

    ``tables`` names the folders of stored tables, as a job's result does. Those
    are read as they are instead of being built from the raw inputs.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root
        for name, path in (tables or {}).items():
            self.store(name, path)

    @classmethod
    def given(cls, spark: SparkSession, **raw_inputs: DataFrame) -> Catalog:
        """A catalog over raw inputs that are DataFrames instead of tables in a folder."""
        cat = cls(spark, "")
        cat.__dict__.update(raw_inputs)
        return cat

    def split_at(self, moment: str) -> tuple[Catalog, Catalog]:
        """The deliveries that came before a moment, and the others. Trainee pages go with their run's response."""
        def came(df: DataFrame, column: str, later: bool) -> DataFrame:
            is_later = F.col(column) >= F.lit(moment).cast("timestamp_ntz")
            return df.filter(is_later if later else ~is_later)

        def part(later: bool) -> Catalog:
            items = came(self.session_items, "fetched_at", later)
            return Catalog.given(
                self.spark, session_items=items,
                trainee_pages=self.trainee_pages.join(items.select("run_id").distinct(), "run_id", "left_semi"),
                contract_files=came(self.contract_files, "received_at", later),
                feedback_rows=came(self.feedback_rows, "received_at", later))

        return part(False), part(True)

    def store(self, name: str, path: str) -> None:
        """From now on, read the table from ``path``."""
        if name == "feedbacks_table":
            self.feedback_stored = self.spark.read.parquet(path)
            self.feedback_unnumbered = self.feedback_stored.drop("id")
        elif name in STORED:
            self.__dict__[name] = self.spark.read.parquet(path)

    # raw inputs
    @cached_property
    def feedback_rows(self) -> DataFrame:
        return raw.feedback_rows(self.spark, self.root)

    @cached_property
    def session_items(self) -> DataFrame:
        return raw.session_items(self.spark, self.root)

    @cached_property
    def trainee_pages(self) -> DataFrame:
        return raw.trainee_pages(self.spark, self.root)

    @cached_property
    def contract_files(self) -> DataFrame:
        return raw.contract_files(self.spark, self.root)

    # feedback
    @cached_property
    def feedback_staged(self) -> DataFrame:
        """Distinct records with cleaned values and reasons; jobs that read it
        several times checkpoint it with ``reuse``."""
        return FB.staged_records(self.feedback_rows)

    @cached_property
    def feedback_valid(self) -> DataFrame:
        return FB.valid_records(self.feedback_staged)

    @property
    def feedback_records(self) -> DataFrame:
        """Valid records for a keyed merge, on which copies have no effect: they are left in where none were removed yet."""
        if "feedback_staged" in self.__dict__:
            return self.feedback_valid
        return FB.valid_records(FB.staged_records(self.feedback_rows, keep_copies=True))

    @cached_property
    def feedback_files(self) -> DataFrame:
        """The files of all records, numbered in load order; told by two columns, without looking at values."""
        return materialize(FB.load_files(self.feedback_staged if "feedback_staged" in self.__dict__ else self.feedback_rows))

    @cached_property
    def feedback_rejects(self) -> DataFrame:
        return FB.rejected_records(self.feedback_staged)

    @cached_property
    def feedback_stored(self) -> DataFrame:
        """The feedback table with the origin (file, line) of each row."""
        return FB.stored_rows(self.feedback_records, with_copies="feedback_staged" not in self.__dict__, files=self.feedback_files)

    @cached_property
    def feedback_unnumbered(self) -> DataFrame:
        """Stored feedback rows without ids, for reports that never show them."""
        if "feedback_stored" in self.__dict__:
            return self.feedback_stored.drop("id")
        return FB.unnumbered_rows(self.feedback_records, with_copies=True)

    def reuse(self, *names: str) -> None:
        """Checkpoint the named tables, for a job that reads them several times."""
        for name in names:
            self.__dict__[name] = materialize(getattr(self, name))

    @cached_property
    def feedbacks_table(self) -> DataFrame:
        return self.feedback_stored.select(*S.FEEDBACKS_TABLE_COLUMNS)

    # sessions
    @cached_property
    def session_runs(self) -> SessionRuns:
        return SessionRuns(self.session_items, self.trainee_pages)

    @cached_property
    def sessions_table(self) -> DataFrame:
        return materialize(self.session_runs.sessions_table()).select(*S.SESSIONS_TABLE_COLUMNS)

    @cached_property
    def clients_table(self) -> DataFrame:
        return materialize(self.session_runs.clients_table()).select(*S.CLIENTS_TABLE_COLUMNS)

    @cached_property
    def trainees_table(self) -> DataFrame:
        return materialize(self.session_runs.trainees_table()).select(*S.TRAINEES_TABLE_COLUMNS)

    # contracts
    @cached_property
    def contract_elements_flagged(self) -> DataFrame:
        return materialize(contract_elements_with_flags(self.contract_files))

    @cached_property
    def contract_elements(self) -> DataFrame:
        return self.contract_elements_flagged.select(*ELEMENT_COLUMNS)

    @cached_property
    def contract_file_status(self) -> DataFrame:
        return materialize(C.file_status(self.contract_files, self.contract_elements_flagged,
                                         self.clients_table, self.sessions_table))

    @cached_property
    def contracts_table(self) -> DataFrame:
        return materialize(C.contracts_table(self.contract_elements_flagged,
                                             self.contract_file_status)).select(
            *S.CONTRACTS_TABLE_COLUMNS)
