"""Test the models using held-out accuracy, reference solutions and synthetic cases."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lower, when

from boothlog.functions.text import normalize_message
from boothlog.models import queries
from boothlog.models.anomalies import explain_log_anomalies, score_log_anomalies
from boothlog.models.effects import fit_model_zone_effects
from boothlog.models.linear import cross_val_predict, fit_mean, fit_probability
from boothlog.models.manual_release import predict_manual_release
from boothlog.models.queues import estimate_queue_wait
from boothlog.models.templates import (
    discover_message_templates,
    learn_message_templates,
    parse_messages,
)
from boothlog.models.turnout_profiles import DAY_PARTS
from boothlog.plans.votes.derived import derive_statistics
from boothlog.sources.scratch import stage
from boothlog.sources.tables import read_log, read_table
from tests.comparison import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.made_up import (
    create_table_df,
    garbled,
    header,
    make_log_rows,
    create_df,
    make_vote_events,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    labels = labels.astype(bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_predicts_second_round_manual_releases(spark, large_tables):
    votes = to_pandas(queries.predict_manual_release(spark, large_tables))
    assert votes["manual_release"].sum() >= 1_000
    assert compute_roc_auc(votes["manual_release"], votes["risk"]) >= 0.6
    assert votes["risk"].mean() == pytest.approx(
        votes["manual_release"].mean(), abs=0.02
    )


def test_faulty_sensor_model_meets_auc_threshold(spark, large_tables):
    inspected = to_pandas(queries.predict_faulty_sensor(spark, large_tables)).dropna()
    assert inspected["sensor_faulty"].sum() >= 50
    assert compute_roc_auc(inspected["sensor_faulty"], inspected["risk"]) >= 0.75


def test_booth_time_model_beats_mean_baseline(spark, large_tables):
    sections = to_pandas(queries.predict_section_booth_time(spark, large_tables))
    actual = sections["median_voto"]
    baseline_mae = (
        (actual - actual.groupby(sections["NR_TURNO"]).transform("mean")).abs().mean()
    )
    assert len(sections) >= 1_000
    assert (actual - sections["predicted_voto"]).abs().mean() <= 0.95 * baseline_mae


def test_turnout_profiles_form_three_compact_clusters(spark, large_tables):
    clustered = queries.cluster_turnout_profiles(spark, large_tables)
    assert_matches_reference_sql(
        clustered.drop("cluster_no"), large_tables, "turnout_profiles"
    )
    profiles = to_pandas(clustered)
    shares = profiles[list(DAY_PARTS)].to_numpy()
    labels = profiles["cluster_no"].to_numpy()
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(3)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.6 * len(shares) * shares.var(
        axis=0
    ).sum()


@pytest.mark.parametrize(
    ("query", "column", "limit"),
    [
        (queries.predict_faulty_sensor, "risk", 1),
        (queries.predict_section_booth_time, "predicted_voto", 86_400),
        (queries.cluster_turnout_profiles, "cluster_no", 2),
    ],
)
def test_predictions_are_in_range_on_small_edge_case_dataset(
    spark, awkward_tables, query, column, limit
):
    predictions = to_pandas(query(spark, awkward_tables))[column]
    assert len(predictions) > 0 and predictions.between(0, limit).all()


def test_second_round_labels_do_not_leak_into_predictions(spark, awkward_tables):
    statistics = stage(derive_statistics(spark, awkward_tables), "statistics")
    success = col("IND_SUCESSO_BIOMETRIA")
    flipped = statistics.withColumn(
        "IND_SUCESSO_BIOMETRIA", success != (col("NR_TURNO") == 2)
    )
    sections = read_table(spark, awkward_tables, "polling_sections")
    electorate = read_table(spark, awkward_tables, "electorate_profile")
    predictions = [
        predict_manual_release(votes, sections, electorate).drop("manual_release")
        for votes in (statistics, flipped)
    ]
    assert_same_rows(*predictions)
    expected_count = statistics.where("NR_TURNO = 2").where(success.isNotNull()).count()
    assert predictions[0].where("risk BETWEEN 0 AND 1").count() == expected_count > 0


def test_cross_val_predict_excludes_own_group_from_training(spark):
    def predict(first_target):
        rows = [
            (n // 2, float(n), first_target if n < 2 else 2.0 * n) for n in range(60)
        ]
        df = create_df(spark, rows, "site long, x double, y double")
        fitted = cross_val_predict(
            df, ["site"], lambda train_df: fit_mean(train_df, ["x"], col("y"), 0)
        )
        return [
            row[1]
            for row in collect_sorted_rows(df.select("x", fitted.alias("fitted")))
        ]

    baseline, perturbed = predict(0.0), predict(1e6)
    assert perturbed[:2] == pytest.approx(baseline[:2])
    assert perturbed != pytest.approx(baseline)


def test_effects_match_direct_least_squares_fit(spark):
    rng = random.Random(5)
    connected_pairs = [
        (str(zone), f"M{zone // 2 + rng.randrange(2)}") for zone in [*range(6)] * 15
    ]
    rows = [
        ("AA", zone, model, True, rng.randrange(90))
        for zone, model in [*connected_pairs, *[("island", "own model")] * 3]
    ]
    excluded_rows = [
        ("AA", "", "M0", True, 5),
        ("AA", "0", None, True, 5),
        ("AA", "0", "M0", False, 5),
    ]
    schema = (
        "SG_UF string, NR_ZONA string, DS_MODELO_URNA string,"
        " IND_SUCESSO_BIOMETRIA boolean, TEMPO_BIOMETRIA int"
    )
    result_df = fit_model_zone_effects(create_df(spark, rows + excluded_rows, schema))

    votes = pd.DataFrame(rows, columns=["uf", "zone", "model", "success", "seconds"])
    design = pd.get_dummies(votes[["zone", "model"]]).to_numpy(float)
    votes["fitted"] = (
        design @ np.linalg.lstsq(design, np.log1p(votes["seconds"]), rcond=None)[0]
    )
    cells = collect_sorted_rows(
        result_df, "NR_ZONA", "DS_MODELO_URNA", "fitted_response"
    )
    assert {cell[:2]: cell[2] for cell in cells} == pytest.approx(
        votes.groupby(["zone", "model"])["fitted"].mean().to_dict()
    )


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    normal_events = [event for n in range(6) for event in make_vote_events(60 * n)]
    logs = {f"usual{n}": normal_events for n in range(30)} | {
        "mix": [(second, f"Pane {step}") for second, step in normal_events],
        "order": [
            (second, step)
            for (second, _), (_, step) in zip(normal_events, normal_events[::-1])
        ],
        "timing": [(second * 100, step) for second, step in normal_events],
    }
    rows = [
        row
        for name, events in logs.items()
        for row in make_log_rows(events, f"1_AA/{name}")
    ]
    scores = score_log_anomalies(
        create_table_df(spark, "terminal_log", rows + rows[:20])
    )
    ranked = collect_sorted_rows(scores, "rank_no", "log_file_name", "main_reason")
    assert [row[0] for row in ranked] == list(range(1, len(logs) + 1))
    assert {row[1:] for row in ranked[:3]} == {
        (f"1_AA/{reason}", reason) for reason in ("mix", "order", "timing")
    }


def test_anomaly_explanations_contain_only_injected_lines(spark):
    normal_events = [(0, "AWAIT"), (1, "TYPED"), (2, "ENABLED"), (3, "DONE")]
    logs = {f"usual{n}": normal_events for n in range(13)} | {
        "mix": [*normal_events, (4, "Porta aberta")],
        "order": [*normal_events, (4, "DONE"), (5, "DONE")],
        "timing": [(0, "AWAIT"), (100, "TYPED"), (101, "ENABLED"), (201, "DONE")],
    }
    rows = [
        row
        for name, events in logs.items()
        for row in make_log_rows(events, f"1_AA/{name}")
    ]
    log_df = create_table_df(spark, "terminal_log", rows * 2)
    columns = (
        "log_file_name",
        "clue_no",
        "line_no",
        "aspect",
        "like_lines",
        F.round("bits", 6),
    )
    # Each injected line occurs in 1 of 16 logs, so its surprisal is 4 bits.
    assert collect_sorted_rows(explain_log_anomalies(log_df), *columns) == [
        ("1_AA/mix", 1, 5, "mix", 1, 4),
        ("1_AA/order", 1, 5, "order", 2, 4),
        ("1_AA/timing", 1, 2, "timing", 1, 4),
        ("1_AA/timing", 2, 4, "timing", 1, 4),
    ]
    limited_df = explain_log_anomalies(log_df, top_logs=2, top_lines=1)
    assert collect_sorted_rows(limited_df, "log_file_name", "line_no") == [
        ("1_AA/order", 5),
        ("1_AA/timing", 2),
    ]


def test_anomaly_ranking_favors_rare_lines_over_mojibake_and_short_logs(
    spark, large_tables
):
    log_df = read_log(spark, large_tables)
    longest = log_df.orderBy(desc("line_no")).first()
    is_injected = (col("log_file_name") == longest.log_file_name) & (
        col("line_no") == 1_000
    )
    message = when(is_injected, "Porta de serviço aberta").otherwise(col("operation"))
    log_flags = log_df.groupBy("log_file_name").agg(
        bool_or(col("operation").contains("Ã§")).alias("garbled"),
        bool_or(col("operation").startswith("Pane geral")).alias("crashed"),
    )
    scores = score_log_anomalies(log_df.withColumn("operation", message))
    logs = to_pandas(scores.join(log_flags, "log_file_name")).set_index("log_file_name")
    injected = logs.loc[longest.log_file_name]
    top = logs.nsmallest(50, "rank_no")
    assert injected["rank_no"] <= 20 and injected["oddest_line_no"] == 1_000
    assert top["garbled"].sum() <= 5
    assert top["line_count"].median() > logs["line_count"].median() / 3
    assert logs.loc[logs["crashed"], "rank_no"].median() < len(logs) / 8


def test_linear_models_fit_with_two_samples(spark):
    train_df = create_df(spark, [(0.0, 1.0), (1.0, 3.0)], "x double, y double")
    mean = fit_mean(train_df, ["x"], col("y"), default=0)
    probability = fit_probability(train_df, ["x"], col("y") > 2)
    (low_mean, low_prob), (high_mean, high_prob) = collect_sorted_rows(
        train_df.select(mean, probability)
    )
    assert (low_mean, high_mean) == pytest.approx(
        (1, 3), abs=0.01
    ) and low_prob < 0.2 < 0.8 < high_prob


def test_every_edge_case_log_gets_anomaly_score(spark, awkward_tables):
    scores = to_pandas(queries.score_log_anomalies(spark, awkward_tables)).sort_values(
        "rank_no"
    )
    assert (
        len(scores)
        == read_log(spark, awkward_tables).select("log_file_name").distinct().count()
    )
    assert np.isfinite(scores["anomaly_score"]).all()
    assert scores["anomaly_score"].is_monotonic_decreasing


def test_templates_capture_numbers_words_and_lists(spark):
    messages = [
        *(f"Autoteste de {part} concluído" for part in ("tela", "leitor", "áudio")),
        *(
            "Tecla [7] presa",
            "Tecla [12] presa",
            "Dump: r1=5 r2=60 r3=7",
            "Dump: r1=9 r2=9",
        ),
        *("Alimentação pela rede", "Alimentação pela bateria", None),
    ]
    log_df = create_table_df(spark, "terminal_log", make_log_rows(enumerate(messages)))
    assert collect_sorted_rows(
        discover_message_templates(log_df), "template", "row_count", "example_fields"
    ) == [
        ("Alimentação pela bateria", 1, []),
        ("Alimentação pela rede", 1, []),
        ("Autoteste de <*> concluído", 3, ["leitor"]),
        ("Dump: r<num>=<num>...", 2, ["r1=5 r2=60 r3=7"]),
        ("Tecla [<num>] presa", 2, ["12"]),
    ]


@pytest.mark.parametrize("tables", ["awkward_tables", "sample_tables"])
def test_template_and_fields_reconstruct_every_message(spark, request, tables):
    log_df = read_log(spark, request.getfixturevalue(tables))

    def render_template(template, fields):
        values = iter(fields)
        return re.sub(
            r"[^ ]*<num>[^ ]*\.\.\.|<num>|<\*>", lambda _: next(values), template
        )

    parsed = collect_sorted_rows(
        parse_messages(log_df, learn_message_templates(log_df))
    )
    lines_df = (
        log_df.select("log_file_name", "line_no", "operation").dropna().distinct()
    )
    expected = collect_sorted_rows(
        lines_df.withColumn("operation", lower(normalize_message(col("operation"))))
    )
    assert [(*row[:2], render_template(*row[2:]).lower()) for row in parsed] == expected


def test_message_variants_share_template_of_most_frequent_spelling(spark):
    canonical = "Memória livre: 5 kB"
    # The mojibake variant is synthetic.
    variants = [
        canonical.upper(),
        f" {canonical} ",
        canonical.replace(" ", "\xa0"),
        garbled(canonical),
    ]
    log_df = create_table_df(
        spark, "terminal_log", make_log_rows(enumerate([canonical, *variants]))
    )
    parsed = parse_messages(log_df, learn_message_templates(log_df))
    assert (
        collect_sorted_rows(parsed, "template", "fields")
        == [("Memória livre: <num> kB", ["5"])] * 5
    )


def test_templates_have_no_case_whitespace_or_encoding_variants(spark, large_tables):
    templates = to_pandas(queries.discover_message_templates(spark, large_tables))[
        "template"
    ]
    assert templates.str.lower().is_unique and 30 < len(templates) < 50
    assert not templates.str.contains("Ã|Â|\xa0|^ | $").any()


def test_queue_estimate_approximates_true_wait_for_poisson_arrivals(spark):
    rng, rows, waits = random.Random(2), [], []
    for section in range(20):
        events = header(secao=str(section))
        arrival = 0.0
        available_at = 0
        for _ in range(150):
            arrival += rng.expovariate(1 / 330)
            start = max(round(arrival), available_at)
            available_at = start + rng.randint(120, 280)
            waits.append(start - arrival)
            events += [(start, "TYPED"), (available_at, "DONE")]
        rows += make_log_rows(events, f"1_AA/{section}.csv") + make_log_rows(
            events, f"2_AA/{section}.csv"
        )

    daily_stats = to_pandas(
        estimate_queue_wait(create_table_df(spark, "terminal_log", rows))
    )
    assert daily_stats["votes"].sum() == len(waits)
    estimate, upper_bound = (
        np.average(daily_stats[name], weights=daily_stats["votes"])
        for name in ("mean_wait_seconds", "mean_wait_limit_seconds")
    )
    assert estimate == pytest.approx(np.mean(waits), rel=0.2)
    assert upper_bound >= max(estimate, np.mean(waits))


def test_queue_estimate_is_unchanged_by_log_splitting(
    spark, splitting_spark, awkward_tables
):
    unsplit_df = queries.estimate_queue_wait(spark, awkward_tables)
    assert_same_rows(
        queries.estimate_queue_wait(splitting_spark, awkward_tables), unsplit_df
    )
