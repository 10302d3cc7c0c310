"""Boundary tests for each rule, with hand-computed expected rows. All logs are synthetic."""

import pytest

from boothlog.catalog import discover_queries
from boothlog.jobs.inspection import report_time_bound_check
from boothlog.vocabulary import (
    BATTERY_MESSAGE,
    MAINS_MESSAGE,
    OPENING_MESSAGE,
    OPENING_REPORT_MESSAGE,
    PLACEHOLDER_SERIAL,
    REFUSAL_MESSAGES,
    SELF_TEST_MESSAGES,
)
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    at,
    garbled,
    header,
    make_log_rows,
    create_df,
    make_vote_events,
    write_tables,
)

QUERIES = discover_queries()
HOUR = 3_600
WESTERN_TOWN = [{"municipio": "00100", "uf": "AA", "clock_offset_hours": -1}]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, log, *columns, **tables):
        tables_dir = write_tables(tmp_path, terminal_log=log, **tables)
        return collect_sorted_rows(QUERIES[name](spark, tables_dir), *columns)

    return run_query


def section(section_id, uf="AA"):
    return {
        "section_id": section_id,
        "uf": uf,
        "zona": "0009",
        "secao": str(section_id),
        "place_id": 1,
    }


def make_votes_ending_at(*end_seconds, booth_seconds=20):
    return [
        event
        for end in end_seconds
        for event in make_vote_events(end - 9 - booth_seconds, booth_seconds)
    ]


def make_section_log(section_id, events, uf="AA"):
    return make_log_rows(
        [*header(secao=str(section_id), second=-2 * HOUR), *events],
        f"1_{uf}/{section_id}",
    )


def garble_events(events):
    return [(second, garbled(message)) for second, message in events]


def test_polling_hours_include_exactly_8am_and_5pm_national_time(run):
    log = make_section_log(1, make_votes_ending_at(-HOUR, 8 * HOUR)) + make_section_log(
        2, make_votes_ending_at(-HOUR - 1, 0)
    )
    log += make_section_log(3, make_votes_ending_at(8 * HOUR + 1))
    columns = ("NR_SECAO", "votes", "early_votes", "late_votes", "overrun_seconds")
    actual = run(
        "votes_outside_polling_hours", log, *columns, municipalities=WESTERN_TOWN
    )
    assert actual == [("2", 2, 1, 0, 0), ("3", 1, 0, 1, 1)]


def test_capture_rate_allows_three_percent_missed_and_ignores_surplus_votes(run):
    counts = {1: ("AA", 97, 100), 2: ("BB", 95, 98), 3: ("BB", 4, 1)}
    log, reports = [], []
    for section_id, (uf, logged_votes, official_votes) in counts.items():
        log += make_section_log(
            section_id, make_votes_ending_at(*range(0, 60 * logged_votes, 60)), uf
        )
        report = {
            "report_id": section_id,
            "section_id": section_id,
            "turno": 1,
            "published_at": at(0),
        }
        reports.append(report | {"votes_counted": official_votes})
    sections = [section(section_id, uf) for section_id, (uf, *_) in counts.items()]
    tables = {"polling_sections": sections, "official_counts": reports}
    columns = ("uf", "official_votes", "missed_votes", "as_expected")
    actual = run("capture_rate_by_state", log, *columns, **tables)
    assert actual == [("AA", 100, 3, True), ("BB", 99, 3, False)]


def test_busy_period_allows_30_second_gaps_and_requires_three_votes(run):
    events, clock = [], 0
    for idle_seconds in (0, 30, 0, 31, 5, -1, 1, 1):
        events += [
            (clock + idle_seconds, "TYPED"),
            (clock := clock + idle_seconds + 10, "DONE"),
        ]
    actual = run(
        "busy_periods", make_log_rows(events), "first_vote_no", "votes", "busy_seconds"
    )
    assert actual == [(0, 3, 60), (5, 3, 32)]


def test_peak_hour_is_end_exclusive_and_breaks_ties_by_earliest_start(run):
    log = make_log_rows(
        [(second, "DONE") for second in (0, HOUR - 1, HOUR, 3 * HOUR, 3 * HOUR)]
    )
    actual = run(
        "peak_hour_per_log", log + log[-1:], "votes", "peak_votes", "peak_start"
    )
    assert actual == [(5, 2, at(0))]


def test_streak_requires_three_manual_releases_regardless_of_time_gaps(run):
    releases = ["MANUAL"] * 2 + ["ATTEMPT1"] + ["MANUAL"] * 3 + ["ATTEMPT1", "MANUAL"]
    events = [
        (HOUR * vote_no + second, step)
        for vote_no, release in enumerate(releases)
        for second, step in enumerate(["TYPED", release, "DONE"])
    ]
    columns = ("first_vote_no", "votes", "first_done_at", "last_done_at")
    actual = run("manual_release_streaks", make_log_rows(events), *columns)
    assert actual == [(3, 3, at(3 * HOUR + 2), at(5 * HOUR + 2))]


@pytest.mark.parametrize(
    ("second_ends", "peak"), [(120, (1, at(80), 40)), (119, (2, at(99), 39))]
)
def test_adjacent_booth_intervals_are_not_concurrent(run, second_ends, peak):
    log = make_section_log(1, make_votes_ending_at(100)) + make_section_log(
        2, make_votes_ending_at(second_ends)
    )
    columns = ("peak_booths", "peak_at", "busy_seconds")
    sections = [section(1), section(2)]
    assert run(
        "polling_place_concurrency", log, *columns, polling_sections=sections
    ) == [peak]


def test_battery_interval_ignores_repeated_switches_and_can_be_open_ended(run):
    mains, battery = MAINS_MESSAGE, BATTERY_MESSAGE
    messages = [
        mains,
        battery,
        "DONE",
        battery,
        mains,
        mains,
        "DONE",
        battery,
        "DONE",
        "DONE",
    ]
    columns = ("start_line", "end_line", "battery_seconds", "votes")
    actual = run("battery_intervals", make_log_rows(enumerate(messages)), *columns)
    assert actual == [(2, 5, 3, 1), (8, None, None, 2)]


def test_fingerprint_scores_deduplicate_repeated_first_round_readings(run):
    def make_attempt_events(*scores):
        readings = [(score, f"Leitura aceita, escore {score}") for score in scores]
        return [*header(), (0, "ATTEMPT1"), *readings]

    log = make_log_rows(make_attempt_events(50, 52), "1_AA/a") + make_log_rows(
        make_attempt_events(50, 52, 80, 90), "2_AA/a"
    )
    assert run("fingerprint_scores", log) == [("TV-1", "ATTEMPT1", True, 4, 50, 66, 90)]


def test_terminal_swaps_handle_placeholder_serials_and_file_names_without_codes(run):
    placeholder_fields = {"some_id": PLACEHOLDER_SERIAL}
    log = [
        *make_log_rows(
            make_votes_ending_at(100), "1_AA/t1-00100-0009-1.csv", **placeholder_fields
        ),
        *make_log_rows(
            make_votes_ending_at(100), "2_AA/t1-00100-0009-1.csv", **placeholder_fields
        ),
        *make_log_rows(
            make_votes_ending_at(700), "1_AA/t2-00100-0009-1.csv", **placeholder_fields
        ),
        *make_log_rows([*header(secao="2"), *make_votes_ending_at(100)], "1_AA/first"),
        *make_log_rows(
            garble_events([*header(secao="2"), *make_vote_events(201)]),
            "1_AA/spare",
            some_id="200",
        ),
    ]
    assert run(
        "terminal_swaps", log, "secao", "old_serial", "new_serial", "downtime_seconds"
    ) == [
        ("1", PLACEHOLDER_SERIAL, PLACEHOLDER_SERIAL, 600),
        ("2", "100", "200", 130),
    ]


def test_opening_delay_handles_garbled_log_without_codes_in_file_name(run):
    log = make_log_rows(
        garble_events([*header(), (90 - HOUR, OPENING_MESSAGE)]), "1_AA/plain name"
    )
    assert run("opening_delays", log, "delay_seconds", municipalities=WESTERN_TOWN) == [
        (90,)
    ]


def test_queue_wait_estimate_handles_garbled_log(run):
    log = make_log_rows(
        garble_events([*header(), *make_votes_ending_at(30, 60, 90, 900)])
    )
    assert run("estimate_queue_wait", log, "secao", "votes", "queued_votes") == [
        ("0001", 4, 2)
    ]


def test_battery_endurance_allows_30_minute_gaps_and_passes_at_nine_hours(run):
    readings_by_serial = {
        "enough": [(0, 100), (1_440, 255), (3_240, 90), (5_041, 10)],
        "weak": [(0, 100), (1_439, None), (3_239, 90)],
        "rising": [(0, 0), (60, 5)],
    }
    rows = [
        (serial, *reading)
        for serial, readings in readings_by_serial.items()
        for reading in readings
    ]
    readings = [
        {
            "reading_id": i,
            "serial_no": serial,
            "read_at": at(second),
            "on_battery": True,
            "reserve_pct": reserve_pct,
        }
        for i, (serial, second, reserve_pct) in enumerate(rows)
    ]
    terminals = [{"serial_no": serial} for serial in (*readings_by_serial, "silent")]
    columns = ("serial_no", "battery_seconds", "reserve_used", "needs_replacement")
    actual = run(
        "battery_endurance",
        [],
        *columns,
        battery_readings=readings,
        terminals=terminals,
    )
    assert actual == [
        ("enough", 3_240, 10, False),
        ("rising", 60, -5, None),
        ("silent", 0, 0, None),
        ("weak", 3_239, 10, True),
    ]


def test_lifecycle_audit_reuses_load_across_openings_but_not_report_or_result(run):
    setup_messages = [
        "Pacote 1 conferido, 2 arquivos",
        *SELF_TEST_MESSAGES,
        "Lacre 07 aplicado",
    ]
    result = "Resultado gravado na mídia 5"
    opening = OPENING_MESSAGE
    messages = [*setup_messages, OPENING_REPORT_MESSAGE, opening, result, opening]
    log = make_log_rows(enumerate([*messages, *setup_messages[:2], opening, result]))
    assert [row[3:] for row in run("audit_terminal_lifecycle", log)] == [
        (1, "07", 4, True, "5", True),
        (1, "07", 4, False, None, False),
        (11, None, 1, False, "5", False),
    ]


def test_refusal_is_timed_only_from_immediately_preceding_typed_event(run):
    not_found, cancelled = REFUSAL_MESSAGES.values()
    events = [(0, "TYPED"), (2, "ATTEMPT1"), (7, cancelled), (8, not_found)]
    events += [(20, "TYPED"), (20, not_found), (30, "TYPED"), (29, not_found)]
    log = make_log_rows([*header(), *events]) + make_log_rows(
        [*header(), *events], "2_AA/again"
    )
    assert run("turned_away_voters", log) == [
        ("1", "AA", "0009", "0001", 3, 3, 1, 2, 7)
    ]


def test_announced_section_takes_precedence_over_file_name(run):
    reassigned_events = [*header(secao="1"), *header(secao="2"), *make_vote_events(0)]
    log = make_log_rows(reassigned_events, "1_AA/a-0009-1.csv") + make_log_rows(
        make_vote_events(0), "1_AA/b-0009-1.csv"
    )
    log += make_log_rows(header(secao="01"), "1_AA/c-9-1.csv")
    columns = ("basis", "section_id", "sections_announced")
    sections = [section(1), section(2)]
    actual = run("link_logs_to_sections", log, *columns, polling_sections=sections)
    assert actual == [("announced", 2, 2), ("name", 1, 0), ("none", None, 0)]


def test_time_bound_check_is_inclusive_and_prints_failing_sections(spark, capsys):
    schema = (
        "NR_TURNO tinyint, SG_UF string, NR_ZONA string, NR_SECAO string,"
        " DT_INICIO_VOTO timestamp_ntz, DT_FIM_VOTO timestamp_ntz, TEMPO_TOTAL int"
    )
    totals = {"fits": 60, "overruns": 61}
    rows = [
        (1, "AA", "9", secao, at(0), at(60), total) for secao, total in totals.items()
    ]
    report_time_bound_check(create_df(spark, rows, schema))
    output = capsys.readouterr().out
    assert (
        "ERROR in 1 sections" in output
        and "overruns" in output
        and "fits" not in output
    )
