"""Compare every query with its SQL definition on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from boothlog.catalog import discover_queries
from boothlog.definitions import has_sql_definition, load_sql_definition
from tests.comparison import assert_same_table, run_duckdb_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# These queries order rows within a group, so they use a different plan for large groups.
ORDERED_QUERIES = (
    "audit_terminal_lifecycle",
    "battery_endurance",
    "battery_intervals",
    "biometric_attempt_funnel",
    "busy_periods",
    "clock_regressions",
    "completed_vote_rows",
    "error_context",
    "event_deltas",
    "event_segment_statistics",
    "extract_votes",
    "fill_metadata_in_file_order",
    "fingerprint_scores",
    "first_typed_ids",
    "link_logs_to_sections",
    "manual_release_streaks",
    "mark_log_votes",
    "metadata_history",
    "office_choice_times",
    "peak_hour_per_log",
    "segment_by_start_marker",
    "segment_in_file_order",
    "step_transitions",
    "stream_vote_timeline",
    "terminal_swaps",
    "turned_away_voters",
    "unique_log_events",
    "vote_order_violations",
    "vote_path_variants",
    "vote_statistics",
    "vote_statistics_by_log",
    "vote_timeline",
)


def parametrize_queries(names, tables_fixture, session_fixture="spark"):
    """Parametrize a test with each query's name and its table and session fixture names."""
    return pytest.mark.parametrize(
        "run", [(name, tables_fixture, session_fixture) for name in names], ids=names
    )


@pytest.fixture(scope="module")
def started(request):
    """Yield futures for the selected tests' queries, run concurrently since each mostly waits."""

    def run_query(name, tables_dir, spark):
        return QUERIES[name](spark, tables_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for item in selected_tests:
        name, *fixture_names = run = item.callspec.params["run"]
        futures[run] = pool.submit(
            run_query, name, *map(request.getfixturevalue, fixture_names)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, run):
    return started[run].result()


@pytest.fixture
def definition(request, run):
    name, tables_fixture, _ = run
    return run_duckdb_sql(
        request.getfixturevalue(tables_fixture), load_sql_definition(name)
    )


@parametrize_queries(QUERIES_WITH_SQL, "awkward_tables")
def test_matches_sql_on_edge_case_tables(result, definition):
    assert definition.num_rows > 0
    assert_same_table(result, definition)


@parametrize_queries(ORDERED_QUERIES, "awkward_tables", "splitting_spark")
def test_matches_sql_when_large_groups_are_split_into_blocks(result, definition):
    assert_same_table(result, definition)


@parametrize_queries(QUERIES_WITH_SQL, "empty_tables")
def test_matches_sql_on_empty_tables(result, definition):
    assert_same_table(result, definition)


@parametrize_queries(QUERIES_WITHOUT_SQL, "empty_tables")
def test_estimates_handle_empty_tables(result, run):
    total_row = {
        "uf": None,
        "row_count": 0,
        "distinct_hashes": 0,
        "distinct_serials": 0,
    }
    assert result.to_pylist() == (
        [total_row] if run[0] == "approx_distinct_events" else []
    )
