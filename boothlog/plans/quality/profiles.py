"""Data profiles of the loaded logs, votes and statistics for manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    countDistinct,
    count_if,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from boothlog import schemas
from boothlog.functions.bitsets import bitset_agg, count_distinct_positions, word_index
from boothlog.operators.sampling import stratified_sample
from boothlog.plans.logs import is_step_message
from boothlog.session import estimate_task_count

PARTITION_COLUMNS = ("turno", "uf")

# 2^14 registers give the distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14

# Adjacent lines share most of their values, so they are repartitioned in runs of this length.
_RUN_LINES = 4_096


def completed_votes_by_state(votes: DataFrame) -> DataFrame:
    """Count completion messages per state and announced round, without deduplication."""
    return (
        votes.filter(is_step_message("DONE"))
        .groupBy("uf", "turno")
        .agg(F.count("*").alias("votes"))
    )


def statistics_profile(statistics: DataFrame) -> DataFrame:
    """Count votes by state and round, day, attempts and success, and column nulls, in one pass."""

    def make_entry(
        profile: str, bucket: Column, total: Column, round_no: Column | None = None
    ) -> Column:
        return struct(
            lit(profile).alias("profile"),
            bucket.cast("string").alias("bucket"),
            lit(round_no).cast("tinyint").alias("NR_TURNO"),
            total.cast("long").alias("total"),
        )

    column_names = schemas.VOTE_STATISTICS.names
    group_counts = statistics.groupBy(
        "SG_UF",
        "NR_TURNO",
        to_date("DT_INICIO_VOTO").alias("day"),
        col("NR_TENTATIVAS_BIOMETRIA").alias("attempts"),
        col("IND_SUCESSO_BIOMETRIA").alias("success"),
    ).agg(
        F.count("*").alias("votes"),
        *(count_if(isnull(name)).alias(f"nulls_{name}") for name in column_names),
    )
    votes = col("votes")
    entries = array(
        make_entry("state_round", col("SG_UF"), votes, col("NR_TURNO")),
        *(
            make_entry(profile, col(profile), votes)
            for profile in ("day", "attempts", "success")
        ),
        *(
            make_entry("nulls", lit(name), col(f"nulls_{name}"))
            for name in column_names
        ),
    )
    # List every column even when the input is empty.
    columns_df = statistics.sparkSession.range(1).select(
        explode(lit(column_names)).alias("name")
    )
    zero_counts = columns_df.select(
        inline(array(make_entry("nulls", col("name"), lit(0))))
    )
    return (
        group_counts.select(inline(entries))
        .unionByName(zero_counts)
        .groupBy("profile", "bucket", "NR_TURNO")
        .agg(F.sum("total").alias("total"))
    )


def log_inventory(log: DataFrame) -> DataFrame:
    """Return each log's time range and counts of rows, distinct and missing lines, and serials."""
    line_no = col("line_no")
    is_loaded = col("is_loaded")

    # A gap ends at each line whose predecessor is missing. The last line of each bitset word is
    # carried into the next word, so that gaps can be detected independently within each word.
    at_word_end = line_no.bitwiseAND(63) == 63
    copies = when(at_word_end, array(lit(True), lit(False))).otherwise(array(lit(True)))
    exploded = log.select(
        "log_file_name", "line_no", "datetime", explode(copies).alias("is_loaded")
    )
    carry_bit = (~is_loaded).cast("long")
    predecessor_mask = shiftleft(bitset_agg(line_no, is_loaded), 1).bitwiseOR(
        F.max(carry_bit)
    )
    gap_end_mask = bitset_agg(line_no, is_loaded & (line_no > 1)).bitwiseAND(
        bitwise_not(predecessor_mask)
    )
    count_exprs = {
        "row_count": count_if(is_loaded),
        "line_count": count_distinct_positions(line_no, is_loaded),
        "numbered_lines": count_distinct_positions(line_no, is_loaded & (line_no > 0)),
        "gaps": bit_count(gap_end_mask),
        "undated_lines": count_distinct_positions(
            line_no, is_loaded & isnull("datetime")
        ),
    }
    line_counts = (
        exploded.groupBy("log_file_name", word_index(line_no) + carry_bit)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("log_file_name")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    file_stats = log.groupBy("log_file_name").agg(
        greatest(F.max(line_no), lit(0)).alias("last_line"),
        F.min("datetime").alias("first_at"),
        F.max("datetime").alias("last_at"),
        countDistinct("some_id").alias("serials"),
    )
    return line_counts.join(file_stats, "log_file_name").select(
        *("log_file_name", "row_count", "line_count"),
        (col("last_line") - col("numbered_lines")).alias("missing_lines"),
        *("gaps", "undated_lines", "first_at", "last_at", "serials"),
    )


def log_null_profile(log: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts for each log field per table partition.

    A task keeps every distinct value it sees in memory, and one split of a compressed table can
    have many millions. The lines are therefore repartitioned first, based on the row count.
    """
    column_names = schemas.LOG_LINE.names
    value = col("value")
    count = col("count")
    run_key = F.hash("log_file_name", floor(col("line_no") / _RUN_LINES))
    lines = log.select(*PARTITION_COLUMNS, *column_names, run_key.alias("run"))
    value_counts = (
        lines.repartition(estimate_task_count(log.sparkSession, log.count()), "run")
        .withColumns({name: col(name).cast("string") for name in column_names})
        .unpivot(list(PARTITION_COLUMNS), column_names, "column_name", "value")
        .groupBy(*PARTITION_COLUMNS, "column_name", "value")
        .count()
    )
    return value_counts.groupBy(*PARTITION_COLUMNS, "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
    )


def approx_distinct_events(log: DataFrame) -> DataFrame:
    """Estimate distinct line hashes and serials with HLL, per state and overall (null state)."""
    source_columns = {"distinct_hashes": "operation_id", "distinct_serials": "some_id"}
    state_sketches = log.groupBy("uf").agg(
        F.count("*").alias("row_count"),
        *(_hll_sketch(column).alias(name) for name, column in source_columns.items()),
    )
    overall = state_sketches.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in source_columns),
    )
    estimates = {name: hll_sketch_estimate(name) for name in source_columns}
    return state_sketches.unionByName(overall, allowMissingColumns=True).withColumns(
        estimates
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first, or the sketch would ignore empty strings as well as nulls.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)


def log_sizes(log: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each log in each table partition."""
    return log.groupBy(*PARTITION_COLUMNS, "log_file_name").agg(
        F.count("*").alias("row_count")
    )


def audit_sample(sizes: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Sample whole logs from :func:`log_sizes`, stratified by table partition.

    The sample is reproducible and includes sampling weights.
    """
    sample = stratified_sample(sizes, PARTITION_COLUMNS, "log_file_name", one_in, seed)
    return sample.select(
        *PARTITION_COLUMNS,
        "log_file_name",
        col("stratum_size").alias("stratum_logs"),
        "row_count",
        (col("stratum_size") / col("sample_size")).alias("sample_weight"),
    )
