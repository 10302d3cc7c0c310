"""Tests for the duration reports, with hand-computed expected rows. All votes are synthetic."""

import pytest

from boothlog.plans.durations import distribution, sections
from tests.comparison import collect_sorted_rows
from tests.made_up import create_df

VOTE_SCHEMA = (
    "NR_SEQ_VOTO bigint, TEMPO_VOTO int, NR_TURNO tinyint, SG_UF string, NR_MUNICIPIO string,"
    " NR_ZONA string, NR_SECAO string, TEMPO_BIOMETRIA int, TEMPO_DIGITACAO int, TEMPO_TOTAL int"
)


def votes(booth_durations, turno=1, uf="AA", zona="1", secao="1", identifying=None):
    section_key = (turno, uf, "100", zona, secao)
    return [
        (vote_no, duration, *section_key, identifying)
        for vote_no, duration in enumerate(booth_durations)
    ]


@pytest.fixture
def report(spark):
    return lambda transform, rows, *columns: collect_sorted_rows(
        transform(create_df(spark, rows, VOTE_SCHEMA)), *columns
    )


def test_percentiles_count_duplicate_values_and_interpolate(report):
    columns = ("metric", "votes", "p50", "p90", "p99")
    actual = report(
        distribution.duration_percentiles, votes([10, 10, 20, 120, None]), *columns
    )
    assert actual == [("TEMPO_VOTO", 4, 15, pytest.approx(90), pytest.approx(117))]


def test_histogram_bins_include_lower_bound_and_last_bin_is_unbounded(report):
    rows = votes([0, 9, 10, 599, 600, 600, 610, 9_000, None], turno=None)
    bins = report(
        distribution.duration_histogram, rows, "bin_start", "votes", "cumulative_share"
    )
    assert len(bins) == 61
    assert bins[:3] == [(0, 2, 0.25), (10, 1, 0.375), (20, 0, 0.375)]
    assert bins[-2:] == [(590, 1, 0.5), (600, 4, 1)]


def test_outliers_exclude_values_at_five_mads_and_zones_with_zero_mad(report):
    rows = votes([89, 90, 98, 100, 100, 100, 102, 110, 111]) + votes(
        [7, 7, 7, 900], zona="2"
    )
    actual = report(
        distribution.duration_outliers, rows, "TEMPO_VOTO", "zone_median", "zone_mad"
    )
    assert actual == [(89, 100, 2), (111, 100, 2)]


def test_sigma_clipping_keeps_boundary_value_and_iterates_to_convergence(report):
    # With nine equal values, the tenth is exactly three standard deviations from the overall mean.
    rows = votes([20] * 9 + [30]) + votes([20] * 10 + [30, 9_000], uf="BB")
    columns = (
        "SG_UF",
        "votes",
        "passes",
        "kept_votes",
        "clipped_mean",
        "clipped_stddev",
    )
    actual = report(distribution.clipped_booth_time, rows, *columns)
    assert actual == [("AA", 10, 0, 10, 21, 3), ("BB", 12, 2, 10, 20, 0)]


def test_slowest_sections_require_ten_votes_and_break_ties_lexicographically(report):
    rows = votes([900] * 9 + [None], secao="few") + votes([900] * 10, secao="")
    rows += votes([30] * 5 + [33] * 5, secao="slow")
    rows += [
        row
        for section_no in range(1, 11)
        for row in votes([30] * 10, secao=str(section_no))
    ]
    actual = report(
        sections.slowest_sections, rows, "rank_no", "NR_SECAO", "median_voto"
    )
    assert actual[:4] == [(1, "slow", 31.5), (2, "1", 30), (3, "10", 30), (4, "2", 30)]
    assert actual[-1] == (10, "8", 30)


def test_missing_round_has_zero_votes_and_zero_mean_gives_null_ratio(report):
    rows = votes([10, 30]) + votes([10], turno=2) + votes([99], turno=3)
    rows += (
        votes([0], secao="2")
        + votes([5], turno=2, secao="2")
        + votes([5], turno=2, secao="3")
    )
    assert [row[2:] for row in report(sections.round_comparison, rows)] == [
        ("1", 2, 1, -1, 20, 10, 0.5),
        ("2", 1, 1, 0, 0, 5, None),
        ("3", 0, 1, 1, None, 5, None),
    ]


def test_rollup_weights_by_votes_and_distinguishes_null_zone_from_subtotal(report):
    rows = votes([10, 10, 10, None], identifying=4) + votes([50], zona=None)
    columns = (
        "area_level",
        "NR_ZONA",
        "votes",
        "mean_voto",
        "max_voto",
        "mean_biometria",
    )
    assert report(sections.duration_rollup, rows, *columns) == [
        *((level, None, 4, 20, 50, 4) for level in ("municipality", "round", "state")),
        ("zone", None, 1, 50, 50, None),
        ("zone", "1", 3, 10, 10, 4),
    ]


def test_manual_release_is_not_first_try_success_and_zero_attempt_votes_are_excluded(
    spark,
):
    schema = (
        "NR_TENTATIVAS_BIOMETRIA bigint, IND_SUCESSO_BIOMETRIA boolean, TEMPO_BIOMETRIA int,"
        " NR_TURNO tinyint, DS_MODELO_URNA string"
    )
    rows = [
        (1, True, 2),
        (3, True, 10),
        (1, False, None),
        (5, False, 30),
        (0, None, 99),
    ]
    result_df = sections.biometric_success_by_model(create_df(spark, rows, schema))
    assert collect_sorted_rows(result_df) == [(None, None, 4, 0.5, 0.25, 2.5, 14)]
