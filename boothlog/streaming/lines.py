"""Streaming tables built from individual log lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    max_by,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from boothlog.functions.clock import (
    SECONDS_PER_MINUTE,
    epoch_seconds,
    floor_to,
    seconds_between,
)
from boothlog.plans.logs import (
    is_counted_vote,
    is_error,
    is_vote_step,
    switches_to_battery,
)
from boothlog.plans.quality.repeats import EVENT_KEY
from boothlog.plans.votes.file_order import vote_timeline
from boothlog.streaming.base import AggregatedTable, LiveTable, RecomputedTable


class LiveVoteTimeline(RecomputedTable):
    """Timeline of completed votes.

    A late-arriving line updates its vote, and a late completion renumbers subsequent votes.
    """

    source = "terminal_log"
    key = ("log_file_name", "vote_no")
    group = ("log_file_name",)

    def facts(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(is_vote_step()).select(
            "log_file_name", "line_no", "datetime", "operation_label_2", "operation"
        )

    def compute(self, facts_df: DataFrame) -> DataFrame:
        return vote_timeline(facts_df)


class LiveVotesPerWindow(AggregatedTable):
    """Completed vote counts per state and 15-minute window, deduplicated across logs."""

    source = "terminal_log"
    key = ("uf", "window_start")

    def aggregate(self, df: DataFrame) -> DataFrame:
        votes = df.filter(is_counted_vote() & isnotnull("datetime")).select(
            "uf", *EVENT_KEY
        )
        return (
            votes.distinct()
            .groupBy("uf", window("datetime", "15 minutes"))
            .agg(count("*").alias("votes"))
            .select("uf", *_window_bounds(), "votes")
        )


class LiveErrorBursts(AggregatedTable):
    """Alerts for logs with at least five errors in a 10-minute sliding window (5-minute slide)."""

    source = "terminal_log"
    key = ("log_file_name", "window_start")
    min_errors = 5

    def aggregate(self, df: DataFrame) -> DataFrame:
        return (
            _select_timestamped_lines(df, is_error())
            .groupBy("log_file_name", window("datetime", "10 minutes", "5 minutes"))
            .agg(count("*").alias("errors"), F.min("line_no").alias("first_line"))
            .filter(col("errors") >= self.min_errors)
            .select("log_file_name", *_window_bounds(), "errors", "first_line")
        )


class LiveLogStatus(AggregatedTable):
    """Latest line and power source per log, by line number rather than arrival order."""

    source = "terminal_log"
    key = ("log_file_name",)

    def aggregate(self, df: DataFrame) -> DataFrame:
        to_battery = switches_to_battery()
        return df.groupBy("log_file_name").agg(
            F.max("line_no").alias("last_line_no"),
            max_by("datetime", "line_no").alias("last_at"),
            max_by("operation", "line_no").alias("last_operation"),
            max_by(to_battery, when(to_battery.isNotNull(), col("line_no"))).alias(
                "on_battery"
            ),
        )


class LiveTerminalSessions(AggregatedTable):
    """Activity sessions per terminal serial number, split on gaps longer than 30 minutes.

    The stream aggregates rows into 30-minute buckets, so no gap within a bucket can split a
    session. Adjacent buckets are merged at read time. This lets a late row merge two sessions
    without retractions, and limits even the placeholder serial to 48 rows per day.
    """

    source = "terminal_log"
    key = ("some_id", "slot")
    max_silence = 30 * SECONDS_PER_MINUTE

    def aggregate(self, df: DataFrame) -> DataFrame:
        time_bucket = floor_to(epoch_seconds("datetime"), self.max_silence)
        return (
            df.filter(isnotnull("some_id") & isnotnull("datetime"))
            .groupBy("some_id", time_bucket.alias("slot"))
            .agg(
                F.min("datetime").alias("first_at"),
                F.max("datetime").alias("last_at"),
                count("*").alias("row_count"),
                count_if(is_error()).alias("errors"),
            )
        )

    def read(self) -> DataFrame:
        serial_window = Window.partitionBy("some_id").orderBy("slot")
        gap_seconds = seconds_between(lag("last_at").over(serial_window), "first_at")
        buckets = (
            super().read().withColumn("after_silence", gap_seconds > self.max_silence)
        )
        return (
            buckets.withColumn("session", count_if("after_silence").over(serial_window))
            .groupBy("some_id", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("row_count").alias("row_count"),
                F.sum("errors").alias("errors"),
            )
            .drop("session")
        )


class LiveVotesAfterErrors(LiveTable):
    """Errors joined to the votes counted in the same log within the next five minutes."""

    source = "terminal_log"
    reach = 5 * SECONDS_PER_MINUTE

    def pairs(self, df: DataFrame) -> DataFrame:
        """Match errors to subsequent votes with a stream-stream join.

        The join key includes a time bucket to reduce skew from long logs. A matching vote falls
        in the error's bucket or the next one, so each error is replicated to both.
        """
        errors = _select_timestamped_lines(df, is_error()).toDF(
            "log_file_name", "error_line", "error_at"
        )
        votes = _select_timestamped_lines(df, is_counted_vote()).toDF(
            "log_file_name", "vote_line", "vote_at"
        )
        error_bucket = floor_to(epoch_seconds("error_at"), self.reach)
        errors = errors.withColumn(
            "slot", explode(array(error_bucket, error_bucket + self.reach))
        )
        votes = votes.withColumn("slot", floor_to(epoch_seconds("vote_at"), self.reach))
        seconds = seconds_between("error_at", "vote_at")
        return (
            errors.join(votes, ["log_file_name", "slot"])
            .filter(
                seconds.between(0, self.reach) & (col("error_line") != col("vote_line"))
            )
            .select(
                *("log_file_name", "error_line", "vote_line", "error_at", "vote_at"),
                seconds.alias("seconds_after"),
            )
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.pairs(self._no_input()).schema).parquet(
            self.table_path
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.pairs(stream)
            .writeStream.format("parquet")
            .option("path", self.table_path)
        )


def _select_timestamped_lines(df: DataFrame, condition: Column) -> DataFrame:
    lines = df.filter(condition & isnotnull("datetime"))
    return lines.select("log_file_name", "line_no", "datetime").distinct()


def _window_bounds() -> list[Column]:
    return [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
