"""Test generic operators against brute-force results on random rows with nulls, ties and hot keys."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from boothlog.functions.bitsets import count_distinct_positions, word_index
from boothlog.functions.text import classify
from boothlog.operators import units
from boothlog.operators.catch_up import find_first_reaching_target
from boothlog.operators.components import connected_components
from boothlog.operators.folds import (
    forward_fill,
    previous_value,
    running_count,
    running_max,
)
from boothlog.operators.frequent import find_frequent_values
from boothlog.operators.overlap import compute_set_overlaps
from boothlog.operators.quantiles import exact_quantiles, median_and_mad, sigma_clip
from boothlog.operators.sampling import stratified_sample
from boothlog.operators.units import GroupSpec, apply_per_group
from tests.comparison import collect_sorted_rows
from tests.made_up import at, create_df

parametrize_split = pytest.mark.parametrize(
    "split", [False, True], ids=["whole", "split"]
)


@pytest.fixture
def rng():
    return random.Random(11)


def get_last_non_null(values):
    return next((value for value in reversed(values) if value is not None), None)


@parametrize_split
@pytest.mark.parametrize("order", ["forward", "backward", "time"])
def test_running_aggregates_over_strict_ordering(spark, rng, split, order):
    rows = [
        (
            position,
            rng.choice("aaab"),
            at(rng.choice((None, 0, 0, 1, 70))),
            rng.choice((None, position)),
        )
        for position in rng.sample(range(-100, 300), 150)
    ]
    group_spec = GroupSpec(("unit",), split, block_rows=16)
    ordering, sort_key = {
        "forward": (group_spec.by_position("place"), lambda row: row[0]),
        "backward": (
            group_spec.by_position("place", backward=True),
            lambda row: -row[0],
        ),
        "time": (
            group_spec.by_time("time", "place"),
            lambda row: (row[2] or at(-1), row[0]),
        ),
    }[order]
    value = col("value")
    result_df = ordering.scan(
        create_df(
            spark, rows, "place long, unit string, time timestamp_ntz, value long"
        ),
        positives=running_count(value > 0),
        record=running_max(value, inclusive=False),
        filled=forward_fill(value),
        before=previous_value(value),
    )

    def compute_expected(row):
        group_rows = sorted(
            (other for other in rows if other[1] == row[1]), key=sort_key
        )
        seen = [other[3] for other in group_rows if sort_key(other) <= sort_key(row)]
        previous_max = max((x for x in seen[:-1] if x is not None), default=None)
        return (
            row[0],
            sum((x or 0) > 0 for x in seen),
            previous_max,
            get_last_non_null(seen),
            [None, *seen][-2],
        )

    columns = ("place", "positives", "record", "filled", "before")
    assert collect_sorted_rows(result_df, *columns) == sorted(
        map(compute_expected, rows)
    )


@parametrize_split
def test_instant_ordering_includes_rows_and_notices_with_same_timestamp(
    spark, rng, split
):
    rows = [
        (
            n,
            rng.choice(("a", "a", None)),
            at(rng.choice((None, 0, 1, 61, 900))),
            rng.random() < 0.1,
        )
        for n in range(120)
    ]
    notice_no = when(col("is_notice"), col("n"))
    ordering = GroupSpec(("unit",), split).by_instant("time", notice_no)
    result_df = ordering.scan(
        create_df(
            spark, rows, "n long, unit string, time timestamp_ntz, is_notice boolean"
        ),
        seen=running_count(lit(True)),
        in_force=forward_fill(notice_no),
    )
    sorted_rows = sorted(
        (time or at(-1), n, group, is_notice) for n, group, time, is_notice in rows
    )
    expected = []
    for time, n, group, is_notice in sorted_rows:
        seen = [
            row[1] if row[3] else None
            for row in sorted_rows
            if row[2] == group and row[0] <= time
        ]
        if not is_notice:
            expected.append((n, len(seen), get_last_non_null(seen)))
    assert collect_sorted_rows(result_df, "n", "seen", "in_force") == sorted(expected)


def test_instant_ordering_rejects_aggregates_requiring_strict_order(spark):
    with pytest.raises(ValueError, match="inclusive"):
        GroupSpec(("id",), False).by_instant("id").scan(
            spark.range(1), before=previous_value(col("id"))
        )


@pytest.mark.parametrize("broadcast_limit", [2, 1])
def test_only_oversized_groups_are_split(splitting_spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(units, "MAX_BROADCAST_UNITS", broadcast_limit)
    sizes = {(None, 1): 21, (None, 2): 3, ("a", 1): 30, ("a", 2): 20}
    df = create_df(
        splitting_spark, list(Counter(sizes).elements()), "name string, part long"
    )

    def count_per_group(subset_df, group_spec):
        return (
            subset_df.groupBy(*group_spec.keys)
            .count()
            .withColumn("split", lit(group_spec.split))
        )

    assert collect_sorted_rows(
        apply_per_group(df, ["name", "part"], count_per_group)
    ) == [(*key, size, size > 20) for key, size in sizes.items()]


@parametrize_split
def test_finds_first_subsequent_row_reaching_target(spark, rng, split):
    positions = sorted(rng.sample(range(-50, 30_000), 200))
    rows = [
        ("a", n, rng.randrange(100), rng.choice((None, rng.randrange(105))))
        for n in positions
    ]
    df = create_df(spark, rows, "unit string, place long, level long, goal long")
    result_df = find_first_reaching_target(
        df, GroupSpec(("unit",), split, block_rows=100), "place", "level", "goal"
    )
    assert collect_sorted_rows(result_df, "place", "reached_at") == [
        (
            position,
            next(
                (row[1] for row in rows if row[1] > position and row[2] >= target), None
            ),
        )
        for _, position, _, target in rows
        if target is not None
    ]


def test_connected_components_of_chains_stars_and_loops(spark, rng):
    nodes = rng.sample(range(1_000), 130)
    chain = nodes[:90]
    star = nodes[90:127]
    pair = nodes[127:129]
    isolated = nodes[129]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]
    result_df = connected_components(
        create_df(spark, [*edges, (isolated, isolated)], "a long, b long")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    )


def test_set_overlaps_with_many_duplicates(spark, rng):
    sets = {f"copy{n:02}": {1, 2, 3} for n in range(12)}
    sets |= {f"other{n}": set(rng.sample(range(40), 6)) for n in range(9)}
    members = [(name, item) for name, items in sets.items() for item in items]
    result_df = compute_set_overlaps(
        create_df(spark, members * 2, "name string, item long"), "name", 4
    )
    assert collect_sorted_rows(result_df) == [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    ]


def test_frequent_values_are_exact_at_the_threshold(spark):
    values = ["hot"] * 301 + ["just"] * 50 + ["short"] * 49 + [None] * 99
    values += map(str, range(600))
    result_df = find_frequent_values(
        create_df(spark, [(x,) for x in values], "x string"), "x", 0.05
    )
    assert collect_sorted_rows(result_df) == [("hot", 301), ("just", 50)]


def test_order_statistics(spark, rng):
    rows = [(rng.choice("aab"), round(rng.paretovariate(1.2) * 10)) for _ in range(500)]
    rows += [("single", 4), *[("on the limit", 0)] * 9, ("on the limit", 10)]
    groups = defaultdict(list)
    for name, value in rows:
        groups[name].append(value)
    df = create_df(spark, [*rows, ("a", None), ("nulls", None)], "name string, x long")

    def compute_clipped_stats(values):
        inliers, iterations = np.array(values), 0
        while not (
            in_bounds := abs(inliers - inliers.mean()) <= 3 * inliers.std()
        ).all():
            inliers = inliers[in_bounds]
            iterations = iterations + 1
        return len(values), iterations, len(inliers), inliers.mean(), inliers.std()

    def compute_count_and_p90(values):
        return len(values), np.quantile(values, 0.9)

    def compute_median_and_mad(values):
        return np.median(values), np.median(abs(values - np.median(values)))

    for result_df, compute_expected in (
        (exact_quantiles(df, ["name"], "x", {"p": 0.9}), compute_count_and_p90),
        (median_and_mad(df, ["name"], "x"), compute_median_and_mad),
        (sigma_clip(df, ["name"], "x"), compute_clipped_stats),
    ):
        assert {row[0]: row[1:] for row in collect_sorted_rows(result_df)} == {
            name: pytest.approx(compute_expected(values))
            for name, values in groups.items()
        }


def test_stratified_sample_is_deterministic_for_given_seed(spark, splitting_spark):
    rows = [
        (name, n)
        for name, size in (("a", 201), ("b", 20), ("c", 1))
        for n in range(size)
    ]

    def draw_sample(session, population, seed):
        df = create_df(session, population, "stratum string, id long")
        return collect_sorted_rows(
            stratified_sample(df, ["stratum"], "id", 20, seed), "stratum", "id"
        )

    sample = draw_sample(spark, rows, 1)
    assert Counter(name for name, _ in sample) == {"a": 11, "b": 1, "c": 1}
    assert draw_sample(splitting_spark, rows[::-1], 1) == sample
    assert draw_sample(spark, rows, 2) != sample


def test_bitsets_count_each_position_once(spark, rng):
    positions = [rng.randrange(-200, 200) for _ in range(500)] + [2**63 - 1, -(2**63)]
    position = col("place")
    words = create_df(spark, [(x,) for x in positions], "place long").groupBy(
        word_index(position)
    )
    assert sum(
        row[1]
        for row in collect_sorted_rows(words.agg(count_distinct_positions(position)))
    ) == len(set(positions))


def test_classify_uses_first_matching_rule(spark):
    df = create_df(spark, [(None,), ("x",), ("y",), ("z",)], "value string")
    label = classify(
        col("value"), {"first": ["x"], "second": ["x", "y"]}, default="other"
    )
    assert collect_sorted_rows(df.withColumn("label", label)) == [
        (None, "other"),
        ("x", "first"),
        ("y", "second"),
        ("z", "other"),
    ]
