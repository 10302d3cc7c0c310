"""Test data builders. All logs, names and corrupted bytes are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boothlog.sources.tables import TABLE_SCHEMAS, table_path
from boothlog.vocabulary import (
    ATTEMPT_STEPS,
    BATTERY_MESSAGE,
    CLOSING_MESSAGE,
    MAINS_MESSAGE,
    OPENING_MESSAGE,
    OPENING_REPORT_MESSAGE,
    REFUSAL_MESSAGES,
    SELF_TEST_MESSAGES,
    STEP_MESSAGES,
)

OPENING_TIME = datetime(2022, 10, 2, 8)
EDGE_CASE_FILE_NAMES = (
    "1_AA/_b.csv",
    "1_AA/.c.csv",
    "_BB/d.csv",
    f"1_AA/{'ç' * 100}.csv",
)


def at(second):
    """Return the timestamp ``second`` seconds after the polls open, or None for a null offset."""
    return None if second is None else OPENING_TIME + timedelta(seconds=second)


def header(
    turno="1", zona="0009", secao="0001", model="TV-1", municipio="00100", second=-60
):
    """Return the five header events logged at startup, as ``(second, message)`` tuples."""
    messages = (
        f"Modelo de Urna: {model}",
        f"Turno da UE: {turno}",
        f"Município: {municipio}",
        f"Zona Eleitoral: {zona}",
        f"Seção Eleitoral: {secao}",
    )
    return [(second, message) for message in messages]


def make_vote_events(start, booth=20):
    """Build events for a normal vote: 5s typing, 4s identification, ``booth`` seconds voting."""
    steps = (
        ("AWAIT", 0),
        ("TYPED", 5),
        ("ATTEMPT1", 6),
        ("ENABLED", 9),
        ("DONE", 9 + booth),
    )
    return [(start + offset, step) for step, offset in steps]


def make_log_rows(events, name="1_AA/t1-00100-0009-0001.csv", **overrides):
    """Build one file's typed rows from ``(second, step or message[, column overrides])`` events."""
    turno, uf = name.split("/")[0].split("_")
    return [
        {
            "log_file_name": name,
            "line_no": line_no,
            "datetime": at(second),
            "operation_label": "INFO",
            "some_id": "100",
            "operation_label_2": "VOTA",
            "operation": STEP_MESSAGES.get(message, message),
            "operation_id": f"{line_no:016X}",
            "uf": uf,
            "turno": turno,
            **overrides,
            **(row_overrides[0] if row_overrides else {}),
        }
        for line_no, (second, message, *row_overrides) in enumerate(events, start=1)
    ]


def garbled(message):
    """Return a step or message as mojibake: UTF-8 bytes decoded as ISO-8859-1."""
    return STEP_MESSAGES.get(message, message).encode().decode("latin-1")


def serialize_log(rows, line_terminator="\n", encoding="latin-1"):
    """Serialize typed rows to the bytes of a tab-separated log file."""
    fields = (
        "operation_label",
        "some_id",
        "operation_label_2",
        "operation",
        "operation_id",
    )
    lines = (
        [f"{row['datetime']:%d/%m/%Y %H:%M:%S}" if row["datetime"] else ""]
        + [row[field] or "" for field in fields]
        for row in rows
    )
    return "".join("\t".join(line) + line_terminator for line in lines).encode(encoding)


def create_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def create_table_df(spark, name, rows):
    """Create a DataFrame with the named input table's schema; missing columns are null."""
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def create_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples and a DDL schema string (``"name type, ..."``)."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(output_dir, **tables):
    """Write all input tables as Parquet, empty by default, and return the directory as a string."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), table_path(output_dir, name)
        )
    return str(output_dir)


def write_files(output_dir, files):
    """Write files from ``{relative path: bytes}`` and return the directory as a string."""
    for name, content in files.items():
        path = Path(output_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(output_dir)


def make_delivered_file_rows(files):
    """Convert ``{relative path: bytes}`` to rows of the ``log_files`` table."""
    return [
        {"file_path": name, "received_at": OPENING_TIME, "file_bytes": content}
        for name, content in files.items()
    ]


_NOISE_MESSAGES = (
    BATTERY_MESSAGE,
    MAINS_MESSAGE,
    "Zona de toque recalibrada",
    "Turno de mesários revezado",
    "Seção Eleitoral sem fila",
    "Modelo de Urna e Município conferidos",
    "Modelo de Urna: ",
    "Turno da UE: 01",
    "Turno da UE: 300",
    "Zona Eleitoral: 9",
    "Escolha registrada para o cargo 7 ",
    " O voto do eleitor foi computado",
    '"aspas abertas \\ e barra (1) [2] {3} $4',
    "",
    None,
)
_MALFORMED_LINES = (
    b"\xef\xbb\xbf02/10/2022 08:00:00\tINFO\t1\tVOTA\tafter a byte order mark\tA\n"
    b"\n \t \n\t\t\t\t\t\r\r\n"
    b"31/02/2022 08:00:00\tINFO\t1\tVOTA\tno such day\tB\r"
    b"2/10/2022 08:00:00\tINFO\t1\tVOTA\tshort day\tC\r\n"
    b"02/10/2022 24:00:00\tINFO\t1\tVOTA\tno such hour\tD\n"
    b"02/10/2022 08:00:60\tINFO\t1\tVOTA\tno such second\tE\n"
    b"02/10/2022 08:00:00 \tINFO\t1\tVOTA\ttrailing space\tF\n"
    b"02/10/2022 08:00:00\x85\tINFO\t1\tVOTA\tnext-line byte \x85 and \x00\tG\n"
    b'02/10/2022 02:30:00\t\t 1 \t\t"unclosed \\\tH\textra\n'
    b"29/02/2024 23:59:59\tINFO\n"
    b"#02/10/2022 08:0"
)


def _make_faulty_log(rng, name, voters, start=0, **header_fields):
    """Generate a day of voting logs, randomly injecting every known terminal and loader fault."""
    events, current_second = [], start

    def emit(message, **overrides):
        nonlocal current_second
        current_second += rng.choice((0, 0, 1, 2, 5, 11, 30, 31))
        if rng.random() < 0.02:
            current_second += rng.choice((-400, -40, 300, 1_800, 3_600))
        if rng.random() < 0.12:
            overrides["operation_label"] = rng.choice(
                ("ERRO", "ERRO", "ERRO", "ALERTA", None)
            )
        if rng.random() < 0.08:
            overrides["operation_id"] = rng.choice(("A", "B", None))
        if rng.random() < 0.02:
            overrides["operation_label_2"] = rng.choice(("GAP", "ENSAIO", "vota", None))
        if rng.random() < 0.01:
            overrides["some_id"] = None
        events.append(
            (None if rng.random() < 0.02 else current_second, message, overrides)
        )

    for voter in range(voters):
        if voter % 5 == 1:
            for _, message in header(**header_fields):
                emit(message, operation_label_2="GAP")
        num_attempts = rng.choice((0, 1, 1, 2, 4, 4, 4))
        steps = [
            "AWAIT",
            "TYPED",
            *ATTEMPT_STEPS[:num_attempts],
            *["MANUAL"] * (num_attempts == 4),
            "ENABLED",
        ]
        for step in (
            *steps,
            f"Escolha registrada para o cargo {rng.choice(('1', '02'))}",
            "DONE",
        ):
            for _ in range(rng.choices((0, 1, 2), (1, 25, 1))[0]):
                emit(step)
        if rng.random() < 0.6:
            emit(rng.choices(_NOISE_MESSAGES, (9, 9, *[1] * 13))[0])
    emit("AWAIT")

    rows = make_log_rows(
        events, name, some_id=rng.choice(("100", "101", "102", "103", "99999999"))
    )
    return [row for row in rows for _ in range(rng.choices((0, 1, 2), (1, 40, 1))[0])]


def _make_terminal_replacement_logs():
    """Generate logs for a section with repeated terminal replacements, each logging an opening."""
    rows = []
    for i in range(24):
        start = 500 * (i // 2)
        events = [
            (start, f"Modelo de Urna: TV-{i % 2}" if i % 5 else "Modelo de Urna"),
            (start if i % 7 else None, OPENING_MESSAGE),
            (start, "Leitura aceita, escore 1"),
            (start + 1, "ATTEMPT1"),
            (start + 2, f"Leitura recusada, escore {i**7}"),
            (start + 3, "ATTEMPT2"),
            (start + 4, f"Leitura aceita, escore {50 + i}"),
            (start + 30, "DONE"),
            (start + 40 * i, "DONE" if i % 3 else CLOSING_MESSAGE),
        ]
        name = f"1_BB/t{i}-00{i % 3}00-5-6.csv"
        rows += make_log_rows(events, name, some_id=str(200 + i))
    return rows + rows[:12]


def _make_custody_and_refusal_logs(rng):
    """Generate a log of unordered preparation, opening and refusal events, plus a partial copy."""
    custody_messages = (
        *("Pacote 1 conferido, 20 arquivos", *SELF_TEST_MESSAGES, "Lacre 007 aplicado"),
        *(OPENING_REPORT_MESSAGE, OPENING_MESSAGE, "Resultado gravado na mídia 3"),
    )
    voter_messages = ("AWAIT", "TYPED", "TYPED", "ENABLED", *REFUSAL_MESSAGES.values())
    extra_messages = ("Lacre 8 aplicado", "Lacre 9 aplicado\n", OPENING_MESSAGE)
    messages = [
        *rng.choices(custody_messages + extra_messages + voter_messages * 2, k=150),
        *custody_messages,
    ]
    events = [
        (rng.choice((None, 0, *[9 * n] * 8)), text) for n, text in enumerate(messages)
    ]
    events[40:40] = header(secao="0002")
    return make_log_rows(events[:30], "1_AA/o-010-3.csv") + make_log_rows(
        events, "2_AA/no codes.csv"
    )


def awkward_tables(seed=7):
    """Generate small input tables that satisfy key constraints but otherwise hold dirty data."""
    rng = random.Random(seed)
    section_keys = [
        ("AA", "0009", "0001"),
        ("AA", "0009", "0002"),
        ("AA", "010", "3"),
        ("BB", "0009", "1"),
    ]
    log_rows = []
    for i, (uf, zona, secao) in enumerate(section_keys):
        for turno, start in (
            ("1", rng.choice((-21_000, 0))),
            ("2", 28 * 86_400 + 27_000),
        ):
            name = f"{turno}_{uf}/t1-00100-{zona}-{secao}.csv"
            header_fields = {
                "turno": turno,
                "zona": zona,
                "secao": secao,
                "municipio": f"00{i}00",
            }
            log_rows += _make_faulty_log(
                rng, name, 24, start, model=f"TV-{rng.randint(1, 3)}", **header_fields
            )

    first_file_rows = [
        row for row in log_rows if row["log_file_name"] == log_rows[0]["log_file_name"]
    ]
    log_rows += [
        {**row, "log_file_name": "2_AA/copy.csv", "turno": "2"}
        for row in first_file_rows[:150]
    ]
    log_rows += [
        {**row, "log_file_name": "1_AA/ç-1-2.csv", "line_no": row["line_no"] - 70}
        for row in first_file_rows
    ]
    log_rows += [
        {**row, "line_no": row["line_no"] + 10**12, "uf": "CC"}
        for row in first_file_rows[:40]
    ]
    log_rows += make_log_rows(
        [(None, "AWAIT"), (None, "DONE"), (None, None)], "1_/undated.csv"
    )
    log_rows += make_log_rows(
        [
            *header(secao="77"),
            (0, "AWAIT"),
            (3e9, "TYPED"),
            (3e9, "ENABLED"),
            (2e11, "DONE"),
        ],
        "1_BB/t2-1-2-77.csv",
    )
    rng.shuffle(log_rows)
    log_rows += _make_terminal_replacement_logs()

    duplicate_content = serialize_log(_make_faulty_log(rng, "1_AA/x.csv", 8), "\r\n")
    files = {
        "1_AA/t1-00100-0009-0001.csv": duplicate_content,
        "1_AA/t1-00100-0009-0001 (1).csv": duplicate_content,
        "1_AA/t1-00100-0009-0002.csv": b"",
        "1_AA/blank.csv": b" \n\t\n",
        "1_AA/_hidden: [a]*+%20ç.csv": _MALFORMED_LINES,
        "1_AA/.csv": serialize_log(_make_faulty_log(rng, "1_AA/x.csv", 3), "\r")[:-9],
        "2_DD/utf8.csv": serialize_log(
            _make_faulty_log(rng, "2_DD/x.csv", 4), encoding="utf-8"
        ),
        "_/no names.csv": serialize_log(_make_faulty_log(rng, "1_AA/x.csv", 3)),
        "01_a=b/equals.csv": _MALFORMED_LINES,
        "1_BB/t1-00100-0009-1.csv": None,
        "1_AA_old/a.csv": duplicate_content,
        "1_AA/deeper/a.csv": duplicate_content,
        "1_AA/a.CSV": duplicate_content,
        "../1_AA.csv": b"x",
        "pending.tmp": None,
    }

    registered_section_keys = [*section_keys, ("BB", "0009", "77"), ("EE", "1", "1")]
    sections = [
        {
            "section_id": i,
            "uf": uf,
            "municipio": f"00{i}00",
            "zona": zona,
            "secao": secao,
            "place_id": (1, 1, None, 2, 2, 3)[i],
            "registered_voters": (30, 10, 25, None, 0, 9)[i],
        }
        for i, (uf, zona, secao) in enumerate(registered_section_keys)
    ]
    electorate = [
        {
            "section_id": rng.choice((0, 1, 3, 99)),
            "gender": rng.choice(("F", "M", None)),
            "age_band": rng.choice(("16-24", "60-74", "75+", None)),
            "schooling": rng.choice(("none", "basic", "higher", None)),
            "voters": rng.randint(0, 9),
            "voters_biometric": rng.choice((0, 1, None)),
        }
        for _ in range(30)
    ]
    reports = [
        {
            "report_id": i,
            "section_id": rng.choice((0, 1, 2, 3, 5, 99)),
            "turno": rng.choice((1, 2)),
            "votes_counted": rng.choice((None, 0, 12, 18, 25)),
            "published_at": at(rng.choice((40_000, 50_000))),
        }
        for i in range(30)
    ]
    event_types = ("signup", "click", "view", "error", "purchase", "View", None)
    events = [
        {
            "event_id": i // 2,
            "ts": at(
                rng.choice((None, *[rng.randrange(200) / 4, rng.randrange(20_000)] * 9))
            ),
            "user_id": rng.choice((1, 1, 1, 2, None)),
            "event_type": rng.choice(event_types),
        }
        for i in range(600)
    ]
    readings = [
        {
            "reading_id": i * 7 % 300,
            "serial_no": rng.choice(("100", "100", "101", "99999999", None)),
            "read_at": at(rng.choice((None, *[i // 3 * 600] * 9))),
            "on_battery": rng.choice((*[True] * 6, False, None)),
            "reserve_pct": rng.choice((*[100 - i // 3] * 6, 255, -1, 0, None)),
        }
        for i in range(300)
    ]
    return {
        "terminal_log": log_rows + _make_custody_and_refusal_logs(rng),
        "battery_readings": readings + readings[:30],
        "log_files": make_delivered_file_rows(files),
        "polling_sections": sections,
        "electorate_profile": [
            *electorate,
            *electorate[:3],
            {"section_id": 2, "voters": 0},
        ],
        "official_counts": reports + reports[:5],
        "terminals": [
            {
                "serial_no": "100",
                "model_name": "TV-1",
                "made_year": 2012,
                "sensor_faulty": True,
            },
            {"serial_no": "101", "sensor_faulty": False},
            {"serial_no": "102", "model_name": "TV-1"},
            {
                "serial_no": "555",
                "model_name": "TV-2",
                "made_year": 2020,
                "sensor_faulty": False,
            },
        ],
        "municipalities": [
            {
                "municipio": f"00{i}00",
                "uf": "AA",
                "municipio_name": "Vila",
                "region_name": f"Region {i % 2}",
                "is_capital": False,
                "clock_offset_hours": -i,
            }
            for i in (0, 1, 3)
        ],
        "events": events + events[:20],
    }
