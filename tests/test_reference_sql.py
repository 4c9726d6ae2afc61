"""The validation jobs compared with their reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from vectorloom.operators.validate import (
    BATCH_ID_CONFLICTS_SQL, FEED_QUALITY_BY_BATCH_SQL,
)
from vectorloom.plans import report_jobs

TABLES = ["collections", "doc_feed", "query_vectors"]


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _rows(df, cols):
    return sorted(tuple(None if v != v else v for v in r) for r in df[cols].itertuples(index=False, name=None))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_reports_match_reference_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    quality_cols = ["batch_no", "collection", "n_rows", "n_redelivered", "n_valid", "n_rejected", "n_auto_id",
                    "n_late"]
    got = report_jobs.feed_quality_by_batch(spark, data_dir).toPandas()
    assert _rows(got, quality_cols) == _rows(_duck(data_dir, FEED_QUALITY_BY_BATCH_SQL), quality_cols)
    conflict_cols = ["collection", "batch_no", "doc_key", "n_requests", "winning_pos", "same_content"]
    got = report_jobs.batch_id_conflicts(spark, data_dir).toPandas()
    assert _rows(got, conflict_cols) == _rows(_duck(data_dir, BATCH_ID_CONFLICTS_SQL), conflict_cols)
