"""Exact-size sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, shiftright, xxhash64

from boothlog.operators.folds import running_count
from boothlog.operators.units import Ordering, GroupSpec, apply_per_group

# Number of leading hash bits used to split a large stratum into blocks for ranking.
_BLOCK_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in_n: int, seed: int
) -> DataFrame:
    """Uniformly sample ``1 / one_in_n`` of each stratum's rows, rounded up.

    Rows are ranked by a seeded hash of ``id_col``, which must be unique within a stratum, so the
    sample does not depend on row order. Adds ``stratum_size`` and ``sample_size``.
    """
    row_hash = xxhash64(lit(seed), *strata, id_col)

    def sample_strata(strata_df: DataFrame, group_spec: GroupSpec) -> DataFrame:
        ordering = Ordering(
            group_spec,
            by=(row_hash, col(id_col)),
            blocks=(shiftright(row_hash, 64 - _BLOCK_BITS),),
        )
        with_sizes = group_spec.with_totals(strata_df, stratum_size=count("*"))
        return (
            ordering.scan(with_sizes, _rank=running_count(lit(True)))
            .withColumn("sample_size", ceil(col("stratum_size") / one_in_n))
            .filter(col("_rank") <= col("sample_size"))
            .drop("_rank")
        )

    return apply_per_group(df, strata, sample_strata)
