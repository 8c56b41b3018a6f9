"""Test each named query against its reference SQL, if any, and on empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stridewatch.catalog import get_all_queries, load_reference_sql
from stridewatch.operators.sequences import MIN_SLICE_ROWS_SETTING
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query_fn in QUERIES.items() if load_reference_sql(query_fn)
]
EMPTY_INPUT_ROW_COUNTS = {
    "risk_band_outlook": 300,
    "risk_lateness_profile": 6,
    "robust_age_trend": 1,
    "sql_over_views": 15,
}
CASES = [(name, tables) for tables in ("odd", "sample") for name in QUERIES_WITH_SQL]
CASES += [(name, "empty") for name in QUERIES]


@pytest.fixture(scope="module")
def checks(
    request, spark, odd_dir, sample_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently in separate sessions, since small queries spend most of their time waiting."""

    def check_query(name: str, tables: str) -> None:
        session = spark.newSession()
        query_fn = QUERIES[name]
        if tables == "empty":
            assert len(
                query_fn(session, empty_dir).collect()
            ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        elif tables == "sample":
            assert_matches_sql(
                query_fn(session, sample_dir), load_reference_sql(query_fn), sample_dir
            )
        else:
            # Force the edge-case tables through the large-table code paths: key slicing and lookup size checks.
            session.conf.set(MIN_SLICE_ROWS_SETTING, "2")
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
            assert_matches_sql(
                query_fn(session, odd_dir), load_reference_sql(query_fn), odd_dir
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query(checks, name, tables):
    checks[name, tables].result()
