"""Reports against SQL over the stored tables (themselves checked by the models)."""

from __future__ import annotations

import tempfile

import duckdb
import pytest

from formaflow import queries as q
from formaflow.plans import reports_sql as rq
from formaflow.plans.catalog import Catalog
from tests.compare import canon


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    cat = Catalog(spark, folder)
    out = tempfile.mkdtemp(prefix="run-")
    con = duckdb.connect()
    for name, df in [("sessions", cat.sessions_table), ("clients", cat.clients_table),
                     ("trainees", cat.trainees_table), ("contracts", cat.contracts_table),
                     ("feedbacks", cat.feedbacks_table)]:
        df.write.parquet(f"{out}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out}/{name}/*.parquet')")
    return folder, con


CASES = [
    ("trainees_per_session", rq.TRAINEES_PER_SESSION_SQL),
    ("active_contracts", rq.ACTIVE_CONTRACTS_SQL),
    ("session_fill_rate", rq.SESSION_FILL_RATE_SQL),
    ("rating_by_client", rq.RATING_BY_CLIENT_SQL),
    ("contract_revenue_rollup", rq.CONTRACT_REVENUE_ROLLUP_SQL),
    ("contract_client_mismatch", rq.CONTRACT_CLIENT_MISMATCH_SQL),
    ("trainee_feedback_coverage", rq.TRAINEE_FEEDBACK_COVERAGE_SQL),
    ("client_running_revenue", rq.CLIENT_RUNNING_REVENUE_SQL),
    ("session_rank_within_client", rq.SESSION_RANK_WITHIN_CLIENT_SQL),
    ("session_date_order", rq.SESSION_DATE_ORDER_SQL),
    ("retention_from_session_end", rq.RETENTION_FROM_SESSION_END_SQL),
    ("expire_old_records", rq.EXPIRE_OLD_RECORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_sql(spark, stored, name, sql):
    folder, con = stored
    got = getattr(q, name)(spark, folder)
    cur = con.execute(sql)
    assert got.columns == [d[0] for d in cur.description]
    assert canon(got.collect()) == canon(cur.fetchall())


def test_top_sessions_is_a_valid_top_ten(spark, stored):
    folder, con = stored
    got = canon(q.top_sessions(spark, folder).collect())
    everything = canon(con.execute(rq.TOP_SESSIONS_ALL_SQL).fetchall())
    assert set(got) <= set(everything)
    best = sorted(everything, key=lambda r: (-r[3], -r[2].toordinal()))[:10]
    assert sorted((r[3], r[2]) for r in got) == sorted((r[3], r[2]) for r in best)
