"""Contract files loaded as they land, each file once and all or nothing.

Files are applied in arrival order, (received_at, file_name). A file is
accepted or rejected whole against the clients and sessions tables, as in the
batch load; accepted elements upsert by id, the last element in arrival
order winning, and a new id takes the received_at of its first accepted
file. The table is kept as per-batch deltas of the contracts a batch changed,
with periodic snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formaflow import schema as S
from formaflow.plans import contracts as C
from formaflow.runtime import new_folder
from formaflow.operators.upsert import upsert
from formaflow.sources.contracts import contract_elements_with_flags
from formaflow.streaming.engine import BatchLog, KeyedTable, file_source, run_file_stream

TABLE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("client_id", T.LongType()),
    T.StructField("session_id", T.LongType()), T.StructField("statut", T.StringType()),
    T.StructField("montant_ht", S.AMOUNT), T.StructField("date_signature", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType())])

OUTPUTS = {
    "applied": T.StructType([T.StructField("file_name", T.StringType()),
                             T.StructField("accepted", T.BooleanType())]),
    **KeyedTable.schemas("table", TABLE),
}


class ContractStream:
    """Load contract files from ``landing_glob`` against fixed dimension tables."""

    def __init__(self, spark: SparkSession, landing_glob: str, clients: DataFrame,
                 sessions: DataFrame, state: str | None = None):
        self.spark = spark
        self.landing_glob = landing_glob
        self.clients = clients
        self.sessions = sessions
        self.state = state or new_folder(spark, "contract_stream")
        self.log = BatchLog(spark, f"{self.state}/outputs", OUTPUTS)
        self.stored = KeyedTable(self.log, "table", "id")
        self.checkpoint = f"{self.state}/checkpoint"
        self._initialized = state is not None

    def run(self, files_per_batch: int | None = None) -> None:
        if not self._initialized:
            self.log.initialize()
            self._initialized = True
        run_file_stream(file_source(self.spark, self.landing_glob, S.CONTRACT_FILES, files_per_batch),
                        self.checkpoint, self._apply)

    def _apply(self, files: DataFrame, batch_id: int) -> None:
        applied = self.log.read("applied", before=batch_id).select("file_name")
        fresh = files.join(applied, "file_name", "left_anti")
        elements = contract_elements_with_flags(fresh).persist()
        try:
            status = C.file_status(fresh, elements, self.clients, self.sessions)
            accepted = (C.accepted_elements(elements, status)
                        .withColumn("created_at", F.col("received_at")))
            merged = upsert(self.table(before=batch_id), accepted, ["id"],
                            ["received_at", "file_name", "pos"], C.VALUE_COLUMNS,
                            first=["created_at"], mark_changes=True)
            self.stored.write(merged.filter("_changed"), batch_id)
            self.log.write("applied", status.select("file_name", "accepted"), batch_id)
        finally:
            elements.unpersist()

    def table(self, before: int | None = None) -> DataFrame:
        return self.stored.read(before).select(*S.CONTRACTS_TABLE_COLUMNS)
