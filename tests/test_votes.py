"""Test vote extraction and statistics on synthetic logs small enough to verify by hand."""

import pytest

from boothlog.plans.quality import checks, losses
from boothlog.plans.votes.extraction import extract_votes
from boothlog.plans.votes.file_order import vote_timeline
from boothlog.plans.votes.marking import mark_log_votes
from boothlog.plans.votes.statistics import vote_statistics, vote_statistics_by_log
from boothlog.vocabulary import ATTEMPT_STEPS, STEP_MESSAGES
from tests.comparison import collect_sorted_rows
from tests.made_up import at, create_table_df, header, make_log_rows, make_vote_events

AWAIT = STEP_MESSAGES["AWAIT"]
DONE = STEP_MESSAGES["DONE"]
DURATION_COLUMNS = ("TEMPO_DIGITACAO", "TEMPO_BIOMETRIA", "TEMPO_VOTO", "TEMPO_TOTAL")
SPARE_LOG_FILE_NAME = "1_AA/t2-00100-0009-0001.csv"


@pytest.fixture
def log(spark):
    return lambda *files: create_table_df(
        spark, "terminal_log", [row for rows in files for row in rows]
    )


@pytest.fixture(params=[False, True], ids=["condensed", "counted first"])
def statistics(request, log):
    return lambda *files: vote_statistics(
        extract_votes(log(*files)), stored=request.param
    )


def garbled(rows):
    """Return the rows with the mojibake caused by reading a UTF-8 file as ISO-8859-1."""
    return [
        {**row, "operation": row["operation"].encode().decode("latin-1")}
        for row in rows
    ]


def test_votes_are_numbered_from_zero_including_incomplete_vote(statistics):
    stats_df = statistics(
        make_log_rows(
            [
                *header(),
                *make_vote_events(0),
                *make_vote_events(100, booth=31),
                (200, "AWAIT"),
            ]
        )
    )
    assert collect_sorted_rows(
        stats_df, "NR_SEQ_VOTO", *DURATION_COLUMNS, "DT_INICIO_VOTO", "DT_FIM_VOTO"
    ) == [
        (0, 5, 4, 20, 29, at(0), at(29)),
        (1, 5, 4, 31, 40, at(100), at(140)),
        (2, None, None, None, None, at(200), at(200)),
    ]


def test_elapsed_time_is_attributed_to_phase_of_later_row_across_hours(statistics):
    cancelled_events = [(0, "AWAIT"), (3_590, "TYPED"), (3_601, "ATTEMPT1")]
    assert collect_sorted_rows(
        statistics(make_log_rows([*cancelled_events, *make_vote_events(10_795)])),
        *DURATION_COLUMNS,
    ) == [(3_590 + 7_194 + 5, 11 + 4, 20, 10_824)]


def test_duplicate_first_row_yields_zero_duration_instead_of_null(statistics):
    assert collect_sorted_rows(
        statistics(make_log_rows([(0, "AWAIT")]) * 2), *DURATION_COLUMNS
    ) == [(0, None, None, None)]


def test_manual_release_counts_as_failed_biometric_attempt(statistics):
    manual_release_events = list(enumerate((*ATTEMPT_STEPS, "MANUAL", "DONE")))
    stats_df = statistics(
        make_log_rows(
            [
                *manual_release_events,
                *make_vote_events(10),
                (50, "ENABLED"),
                (60, "DONE"),
            ]
        )
    )
    assert collect_sorted_rows(
        stats_df, "NR_SEQ_VOTO", "NR_TENTATIVAS_BIOMETRIA", "IND_SUCESSO_BIOMETRIA"
    ) == [
        (0, 5, False),
        (1, 1, True),
        (2, 0, None),
    ]


def test_numeric_overflow_yields_null(statistics):
    stats_df = statistics(
        make_log_rows([*header(turno="300"), *make_vote_events(0, booth=2**31)])
    )
    assert collect_sorted_rows(stats_df, "NR_TURNO", *DURATION_COLUMNS) == [
        (None, 5, 4, None, None)
    ]


@pytest.mark.parametrize(
    ("strict", "numbers"), [(False, [2, 1, 1, 2]), (True, [0, 0, 1, 2])]
)
def test_vote_ids_when_timestamps_tie_with_completions(log, strict, numbers):
    log_rows = make_log_rows([(0, "AWAIT"), (0, "DONE"), (0, "DONE"), (1, "AWAIT")])
    votes_df = extract_votes(log(log_rows), strict=strict)
    expected = zip((at(0), at(0), at(0), at(1)), (AWAIT, DONE, DONE, AWAIT), numbers)
    assert collect_sorted_rows(
        votes_df, "datetime", "operation", "vote_local_id"
    ) == list(expected)


@pytest.mark.parametrize(
    ("strict", "place"), [(False, (None, "")), (True, ("0009", "0001"))]
)
def test_messages_resembling_headers_are_ignored_only_in_strict_mode(
    log, strict, place
):
    lookalike_events = [
        (0, "Zona de toque recalibrada"),
        (0, "Seção Eleitoral sem fila"),
    ]
    votes_df = extract_votes(
        log(make_log_rows([*header(), *lookalike_events, (1, "DONE")])), strict=strict
    )
    assert collect_sorted_rows(votes_df, "zona", "secao") == [place]


def test_last_header_value_applies_to_all_rows_with_same_timestamp(log):
    log_rows = make_log_rows(
        [(0, "DONE"), (5, "DONE"), (5, "Turno da UE: 3"), (5, "Turno da UE: 2")]
    )
    assert collect_sorted_rows(extract_votes(log(log_rows)), "datetime", "turno") == [
        (at(0), None),
        (at(5), "2"),
    ]


def test_rehearsals_are_excluded(log):
    assert extract_votes(
        log(make_log_rows(make_vote_events(0), operation_label_2="ENSAIO"))
    ).isEmpty()


def test_spare_terminal_votes_merge_by_section_but_not_by_log(log):
    log_df = log(
        make_log_rows([*header(), *make_vote_events(0)]),
        make_log_rows([*header(), *make_vote_events(1_000)], SPARE_LOG_FILE_NAME),
    )
    assert collect_sorted_rows(
        vote_statistics(extract_votes(log_df)), "TEMPO_VOTO"
    ) == [(40,)]
    assert collect_sorted_rows(vote_statistics_by_log(log_df), "TEMPO_VOTO") == [
        (20,),
        (20,),
    ]


def test_timeline_uses_file_order_when_clock_is_set_back(log):
    timeline_df = vote_timeline(
        log(
            make_log_rows(
                [*make_vote_events(500), *make_vote_events(0, booth=7), (90, "AWAIT")]
            )
        )
    )
    assert collect_sorted_rows(
        timeline_df, "vote_no", "service_seconds", "booth_seconds", "idle_seconds"
    ) == [
        (0, 24, 20, None),
        (1, 11, 7, -524),
    ]


def test_duplicate_operation_ids_fan_out_marked_rows(log):
    duplicate_id = {"operation_id": "SAME"}
    log_rows = make_log_rows(
        [
            (0, "DONE"),
            (1, "AWAIT", duplicate_id),
            (1, "AWAIT", duplicate_id),
            (2, "TYPED"),
        ]
    )
    assert collect_sorted_rows(mark_log_votes(log(log_rows)), "line_no", "op_id") == [
        (1, None),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (4, 2),
    ]


def test_quality_checks_fail_for_section_with_two_terminals(log):
    primary_events = [*header(), *make_vote_events(0), *make_vote_events(100)]
    spare_events = [*header(), *make_vote_events(5_000), *make_vote_events(5_100)]
    valid_rows = make_log_rows(
        [*header(secao="0002"), *make_vote_events(0)], "1_AA/sound.csv"
    )
    stats_df = vote_statistics(
        extract_votes(
            log(
                make_log_rows(primary_events),
                make_log_rows(spare_events, SPARE_LOG_FILE_NAME),
                valid_rows,
            )
        )
    )
    expected = [("0001", False), ("0002", True)]
    assert (
        collect_sorted_rows(checks.check_time_bound(stats_df), "NR_SECAO", "passed")
        == expected
    )
    assert (
        collect_sorted_rows(
            checks.check_votes_per_section(stats_df, limit=1), "NR_SECAO", "passed"
        )
        == expected
    )


def test_each_completion_is_counted_in_exactly_one_category(log):
    primary_rows = make_log_rows(
        [
            *header(second=None),
            (None, "DONE"),
            *make_vote_events(0),
            *make_vote_events(50),
            (99, "DONE"),
        ]
    )
    spare_rows = make_log_rows(
        [*header(), (1, "DONE"), *make_vote_events(900)], SPARE_LOG_FILE_NAME
    )
    duplicate_rows = [row for row in primary_rows if row["datetime"] == at(79)]
    garbled_rows = garbled(
        make_log_rows([*header(), *make_vote_events(0)], "1_AA/utf8.csv")
    )
    votes_df = extract_votes(
        log(primary_rows, spare_rows, duplicate_rows, garbled_rows)
    )
    assert losses.explain_missed_votes(votes_df).first().asDict() == {
        "NR_TURNO": 1,
        "SG_UF": "AA",
        "completions": 8,
        "unattributed": 1,
        "undated": 1,
        "repeated": 1,
        "collided": 1,
        "untimed": 2,
        "counted": 2,
    }


def test_repair_restores_only_garbled_messages(log):
    valid_events = [
        *header(),
        *make_vote_events(0),
        (40, "SÃO JOÃO"),
        (41, "Ã§ €"),
        (42, ""),
        (43, None),
    ]
    original_rows = make_log_rows(
        [*header(), *make_vote_events(0), (40, "31 °C")], SPARE_LOG_FILE_NAME
    )
    garbled_rows = garbled(original_rows)
    repaired_df = losses.repair_garbled_logs(
        log(make_log_rows(valid_events), garbled_rows)
    )
    expected = [(row, False) for row in make_log_rows(valid_events)]
    expected += [
        (row, row != garbled_row)
        for row, garbled_row in zip(original_rows, garbled_rows)
    ]
    assert collect_sorted_rows(
        repaired_df, "log_file_name", "line_no", "operation", "repaired"
    ) == [
        (row["log_file_name"], row["line_no"], row["operation"], is_repaired)
        for row, is_repaired in expected
    ]
