"""Explicit schemas for the input tables and output datasets.

Schema inference is not used: codes such as ``0009`` remain strings, including in partition
columns, and timestamps are wall-clock values without a time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_BOOLEAN = BooleanType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The six tab-separated fields of a log line: timestamp, level, serial, application, message, hash.
LOG_LINE = _schema(
    datetime=_TIMESTAMP,
    operation_label=_STRING,
    some_id=_STRING,
    operation_label_2=_STRING,
    operation=_STRING,
    operation_id=_STRING,
)

RAW_LOG_LINE = _schema(
    datetime=_STRING,
    operation_label=_STRING,
    log_id=_STRING,
    operation_label_2=_STRING,
    operation=_STRING,
    operation_id=_STRING,
)

TYPED_LOG = StructType(
    [
        *_schema(log_file_name=_STRING, line_no=_LONG),
        *LOG_LINE,
        *_schema(uf=_STRING, turno=_STRING),
    ]
)

VOTES = _schema(
    datetime=_TIMESTAMP,
    operation=_STRING,
    log_file_name=_STRING,
    modelo_urna=_STRING,
    municipio=_STRING,
    secao=_STRING,
    vote_local_id=_LONG,
    turno=_STRING,
    uf=_STRING,
    zona=_STRING,
)

VOTE_STATISTICS = _schema(
    NR_TURNO=ByteType(),
    SG_UF=_STRING,
    NR_ZONA=_STRING,
    NR_SECAO=_STRING,
    NR_SEQ_VOTO=_LONG,
    NR_TENTATIVAS_BIOMETRIA=_LONG,
    IND_SUCESSO_BIOMETRIA=_BOOLEAN,
    TEMPO_DIGITACAO=_INT,
    TEMPO_BIOMETRIA=_INT,
    TEMPO_VOTO=_INT,
    DT_INICIO_VOTO=_TIMESTAMP,
    DT_FIM_VOTO=_TIMESTAMP,
    DS_MODELO_URNA=_STRING,
    NR_MUNICIPIO=_STRING,
    TEMPO_TOTAL=_INT,
)

LOG_FILES = _schema(file_path=_STRING, received_at=_TIMESTAMP, file_bytes=BinaryType())

POLLING_SECTIONS = _schema(
    section_id=_LONG,
    uf=_STRING,
    municipio=_STRING,
    zona=_STRING,
    secao=_STRING,
    place_id=_LONG,
    registered_voters=_INT,
)

ELECTORATE_PROFILE = _schema(
    section_id=_LONG,
    gender=_STRING,
    age_band=_STRING,
    schooling=_STRING,
    voters=_INT,
    voters_biometric=_INT,
)

OFFICIAL_COUNTS = _schema(
    report_id=_LONG,
    section_id=_LONG,
    turno=_INT,
    votes_counted=_INT,
    published_at=_TIMESTAMP,
)

TERMINALS = _schema(
    serial_no=_STRING, model_name=_STRING, made_year=_INT, sensor_faulty=_BOOLEAN
)

MUNICIPALITIES = _schema(
    municipio=_STRING,
    uf=_STRING,
    municipio_name=_STRING,
    region_name=_STRING,
    is_capital=_BOOLEAN,
    clock_offset_hours=_INT,
)

BATTERY_READINGS = _schema(
    reading_id=_LONG,
    serial_no=_STRING,
    read_at=_TIMESTAMP,
    on_battery=_BOOLEAN,
    reserve_pct=_INT,
)

EVENTS = _schema(event_id=_LONG, ts=_TIMESTAMP, user_id=_LONG, event_type=_STRING)
