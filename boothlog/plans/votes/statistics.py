"""Per-vote statistics: phase durations, biometric attempts and outcome, and terminal metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from boothlog import schemas
from boothlog.operators.units import GroupSpec, apply_per_group
from boothlog.operators.workflow import Workflow
from boothlog.plans.logs import PHASE_MESSAGES, per_log
from boothlog.plans.votes.extraction import extract_votes
from boothlog.vocabulary import ATTEMPT_STEPS, STEP_MESSAGES

STATE_KEY = ("NR_TURNO", "SG_UF")
ZONE_KEY = (*STATE_KEY, "NR_ZONA")
SECTION_KEY = (*ZONE_KEY, "NR_SECAO")
VOTE_KEY = (*SECTION_KEY, "NR_SEQ_VOTO")

VOTING_WORKFLOW = Workflow(
    time="datetime",
    message="operation",
    phases={f"TEMPO_{phase}": messages for phase, messages in PHASE_MESSAGES.items()},
    end_marker=STEP_MESSAGES["DONE"],
    attempts=[STEP_MESSAGES[step] for step in (*ATTEMPT_STEPS, "MANUAL")],
    failures=[STEP_MESSAGES["MANUAL"]],
)

_OUTPUT_COLUMN_NAMES = {
    "attempts": "NR_TENTATIVAS_BIOMETRIA",
    "success": "IND_SUCESSO_BIOMETRIA",
    "seconds_total": "TEMPO_TOTAL",
    "first_at": "DT_INICIO_VOTO",
    "last_at": "DT_FIM_VOTO",
    "modelo_urna": "DS_MODELO_URNA",
    "municipio": "NR_MUNICIPIO",
}


def with_vote_key(votes: DataFrame) -> DataFrame:
    """Add the vote statistics key columns to extracted vote rows."""
    return votes.selectExpr(
        "*",
        "try_cast(turno AS tinyint) AS NR_TURNO",
        "uf AS SG_UF",
        "zona AS NR_ZONA",
        "secao AS NR_SECAO",
        "vote_local_id AS NR_SEQ_VOTO",
    )


def vote_statistics(votes: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate extracted rows by round, section and vote number, including unfinished votes.

    The file is not part of the grouping key, so first-round votes repeated in a second-round file
    appear only once. A manual identification counts as both an attempt and a failure. Values that
    overflow their column type become null.

    A section can span any number of files, so every vote is pre-aggregated before sorting. If the
    rows are already materialised (``stored``), it is cheaper to count them first and pre-aggregate
    only large sections.
    """
    keyed_votes = with_vote_key(votes)
    if stored:
        return apply_per_group(
            keyed_votes,
            SECTION_KEY,
            lambda df, groups: _summarise_votes(groups.gather(df), groups),
        )
    return _summarise_votes(keyed_votes, GroupSpec(SECTION_KEY, split=True))


@per_log
def vote_statistics_by_log(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Compute vote statistics per log file, using strict segmentation of a typed log.

    Including ``log_file_name`` in the key keeps votes from a section's replacement and original
    terminals separate, and lets normal-sized logs be segmented and aggregated in a single shuffle.
    """
    votes = with_vote_key(extract_votes(log, logs, strict=True))
    return _summarise_votes(votes, logs.within(*SECTION_KEY))


def _summarise_votes(votes: DataFrame, section_groups: GroupSpec) -> DataFrame:
    summary = VOTING_WORKFLOW.summarise(
        votes, section_groups.within("NR_SEQ_VOTO"), ["modelo_urna", "municipio"]
    )
    return summary.withColumnsRenamed(_OUTPUT_COLUMN_NAMES).selectExpr(
        *(key for key in section_groups.keys if key not in SECTION_KEY),
        *(
            f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schemas.VOTE_STATISTICS
        ),
    )


def filter_finished_votes(statistics: DataFrame) -> DataFrame:
    """Keep votes with a non-null booth time."""
    return statistics.filter(col("TEMPO_VOTO").isNotNull())


def filter_known_sections(df: DataFrame) -> DataFrame:
    """Keep rows whose zone and section are both non-null and non-empty."""
    return df.filter((col("NR_ZONA") != "") & (col("NR_SECAO") != ""))
