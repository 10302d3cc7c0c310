"""Extra input columns whose names collide with the operators' internal columns."""

from pyspark.sql.functions import lit

CONFLICTING_COLUMN_NAMES = (
    "bad block bucket component_id copies count digest domain held_out host ids kept key length "
    "line lost n_words node offset path piece row rule sample score sequence_id shard text_id "
    "token tokens trusted verdict weight"
).split() + ["a.b"]


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
