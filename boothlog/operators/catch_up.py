"""For each row with a target, find the first later row in its group whose value reaches it.

A self-join would compare each such row with all later rows. Instead, the rows form the leaves of a
range-maximum tree, where each node stores the maximum value under each of its children. A query
ascends until a later sibling reaches the target, then descends into the first child that does. Each
aggregation group is bounded by the branching factor, and the number of steps is logarithmic in the
length of the input group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    lit,
    shiftright,
    struct,
    when,
)

from boothlog.operators.joins import null_safe_join, salted_lookup_join
from boothlog.operators.units import GroupSpec
from boothlog.sources.scratch import stage

CHILD_BITS = 7


def find_first_reaching_target(
    df: DataFrame, group_spec: GroupSpec, position_col: str, value_col: str, goal: str
) -> DataFrame:
    """Return the rows with a non-null ``goal``, adding a ``reached_at`` column.

    ``reached_at`` is the first later position where ``value_col`` is at least the goal, or null if
    there is none. All three input columns must be integers, and only ``goal`` may be null.
    """
    df = stage(df, "waiting")
    min_position, max_position = (
        df.agg(F.min(position_col), F.max(position_col)).fillna(0).first()
    )
    leaf_id = col(position_col).cast("long") - min_position
    height = max(-(-(max_position - min_position).bit_length() // CHILD_BITS), 1)
    leaves = df.select(
        *group_spec.keys, leaf_id.alias("_node"), col(value_col).alias("_top")
    )
    levels = tree_levels(leaves, group_spec.keys, height)
    match_id = col("_found")
    match_level = col("_level")

    def search_level(
        queries: DataFrame, level: int, node: Column, after: Column, is_active: Column
    ) -> DataFrame:
        """Move each active query to the node's first child past ``after`` that reaches its goal."""
        queries = queries.withColumn("_node", node)
        keys = [*group_spec.keys, "_node"]
        if group_spec.split:
            queries = salted_lookup_join(queries, levels[level], keys)
        else:
            queries = null_safe_join(queries, levels[level], keys, "left")
        candidates = F.filter(
            "_children",
            lambda child: (child["_node"] > after) & (child["_top"] >= col(goal)),
        )
        updates = {
            "_found": when(is_active, array_min(candidates["_node"])).otherwise(
                match_id
            ),
            "_level": when(is_active, level).otherwise(match_level),
        }
        return queries.withColumns(updates).drop("_children")

    def ancestor_id(levels_up: int) -> Column:
        return shiftright(leaf_id, min(CHILD_BITS * levels_up, 63))

    initial_state = dict.fromkeys(("_found", "_level"), lit(None).cast("long"))
    queries = df.filter(col(goal).isNotNull()).withColumns(initial_state)
    for level in range(height):
        queries = search_level(
            queries,
            level,
            ancestor_id(level + 1),
            ancestor_id(level),
            match_id.isNull(),
        )
    for level in reversed(range(height - 1)):
        queries = search_level(
            queries,
            level,
            match_id,
            lit(-1),
            match_id.isNotNull() & (match_level == level + 1),
        )
    return queries.select(*df.columns, (match_id + min_position).alias("reached_at"))


def tree_levels(
    leaves: DataFrame, keys: tuple[str, ...], height: int
) -> list[DataFrame]:
    """Build one ``_node, _children`` DataFrame per level, bottom-up from ``_node, _top`` leaves."""
    levels, nodes = [], leaves
    for _ in range(height):
        nodes = (
            nodes.groupBy(*keys, shiftright("_node", CHILD_BITS).alias("_parent"))
            .agg(
                F.max("_top").alias("_top"),
                collect_list(struct("_node", "_top")).alias("_children"),
            )
            .withColumnRenamed("_parent", "_node")
        )
        levels.append(nodes.drop("_top"))
    return levels
