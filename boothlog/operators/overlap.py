"""Compute pairwise set intersection sizes without a self-join on every item.

Items that belong to exactly the same sets form an equivalence class. Sets are paired once per
class, so a thousand copies of a long file produce one row per pair of copies (the size of the
result) instead of one row per pair and line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from boothlog.operators.joins import null_safe_join
from boothlog.session import shuffle_partitions
from boothlog.sources.scratch import stage

# Sets in a large class are paired in square tiles of about this width, one tile per join key.
SETS_PER_TILE = 512


def compute_set_overlaps(
    members: DataFrame, set_col: str, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Return each intersecting pair ``set_a < set_b`` with ``size_a``, ``size_b`` and ``shared``.

    ``set_col`` identifies a row's set and the other columns identify its item. None may be null.
    """
    item_cols = [name for name in members.columns if name != set_col]
    members = stage(members.withColumnRenamed(set_col, "holder").distinct(), "members")

    # The min and max identify a class of two sets. Larger classes also need the 128-bit checksum.
    signature = {
        "holders": count("*"),
        "set_a": F.min("holder"),
        "set_b": F.max("holder"),
        "checksum_a": bit_xor(xxhash64(lit("a"), "holder")),
        "checksum_b": bit_xor(xxhash64(lit("b"), "holder")),
    }
    classes = stage(
        members.groupBy(*item_cols)
        .agg(*(agg.alias(name) for name, agg in signature.items()))
        .filter(col("holders") > 1)
        .groupBy(*signature)
        .agg(count("*").alias("shared"), F.min(struct(*item_cols)).alias("example")),
        "classes",
    )
    pairs = classes.filter("holders = 2").select("set_a", "set_b", "shared")
    large_classes = classes.filter("holders > 2").select(
        "example.*", "holders", "shared"
    )
    if not large_classes.isEmpty():
        pairs = pairs.unionByName(
            _generate_set_pairs(
                members.join(large_classes, item_cols), item_cols, sets_per_tile
            )
        )

    overlaps = pairs.groupBy("set_a", "set_b").agg(F.sum("shared").alias("shared"))
    set_sizes = members.groupBy("holder").count()
    for side in ("a", "b"):
        side_sizes = set_sizes.toDF(f"set_{side}", f"size_{side}")
        overlaps = null_safe_join(overlaps, side_sizes, [f"set_{side}"])
    return overlaps.select("set_a", "set_b", "size_a", "size_b", "shared")


def _generate_set_pairs(
    members: DataFrame, item_cols: list[str], sets_per_tile: int
) -> DataFrame:
    num_tiles = ceil(col("holders") / sets_per_tile)
    tile_id = pmod(xxhash64("holder"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    left = members.select(
        *item_cols,
        "shared",
        col("holder").alias("set_a"),
        tile_id.alias("x"),
        all_tiles.alias("y"),
    )
    right = members.select(
        *item_cols,
        col("holder").alias("set_b"),
        all_tiles.alias("x"),
        tile_id.alias("y"),
    )
    # Repartition: the join's input is far smaller than its output, so Spark would use one task.
    join_keys = [*item_cols, "x", "y"]
    left = left.repartition(shuffle_partitions(members.sparkSession), *join_keys)
    pairs = left.join(right.hint("shuffle_hash"), join_keys).filter(
        col("set_a") < col("set_b")
    )
    return pairs.select("set_a", "set_b", "shared")
