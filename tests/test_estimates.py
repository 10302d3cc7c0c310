"""Check that sketches and samples match the exact values within their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from boothlog.jobs.queries import sample_typed_log
from boothlog.plans.durations.distribution import PERCENTILES
from boothlog.plans.durations.queries import approx_booth_quantiles
from boothlog.plans.process.queries import expected_time_to_completion
from boothlog.plans.quality.queries import approx_distinct_events
from boothlog.sources.tables import read_log
from tests.comparison import get_reference_rows, collect_sorted_rows


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    durations_by_group = defaultdict(list)
    for row in get_reference_rows(tables, "vote_statistics"):
        if row["TEMPO_VOTO"] is not None:
            for state in (row["SG_UF"], None):
                durations_by_group[row["NR_TURNO"], state].append(row["TEMPO_VOTO"])

    actual = approx_booth_quantiles(spark, tables).collect()
    assert len(actual) == len(durations_by_group)
    for row in actual:
        values = np.array(durations_by_group[row.NR_TURNO, row.SG_UF])
        assert row.votes == len(values)
        for column, quantile in PERCENTILES.items():
            assert (values < row[column]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[column]).sum() >= (quantile - 0.005) * len(values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact = {row["uf"]: row for row in get_reference_rows(tables, "distinct_events")}
    actual = approx_distinct_events(spark, tables).collect()
    assert len(actual) == len(exact)
    for row in actual:
        assert row.row_count == exact[row.uf]["row_count"]
        for column in ("distinct_hashes", "distinct_serials"):
            assert row[column] == pytest.approx(exact[row.uf][column], rel=0.05, abs=2)


def test_row_sample_contains_about_ten_percent_of_each_partition(spark, tables):
    rows = collect_sorted_rows(read_log(spark, tables))
    sample = collect_sorted_rows(sample_typed_log(spark, tables))
    assert Counter(sample) <= Counter(rows)
    sample_counts = Counter(row[-2:] for row in sample)
    for partition, row_count in Counter(row[-2:] for row in rows).items():
        assert (
            abs(sample_counts[partition] - row_count / 10)
            <= 1.5 * math.sqrt(row_count) + 2
        )


def test_expected_completion_times_satisfy_markov_chain_equations(spark, tables):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(expected_time_to_completion(spark, tables))
    }
    expected = defaultdict(lambda: np.zeros(2), DONE=np.zeros(2))
    for transition in get_reference_rows(tables, "step_transitions"):
        cost = np.array([transition["mean_seconds"] or 0, 1])
        expected[transition["from_step"]] += transition["probability"] * (
            cost + actual[transition["to_step"]]
        )
    assert actual == {
        step: pytest.approx(tuple(costs)) for step, costs in expected.items()
    }
