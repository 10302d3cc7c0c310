"""Define a recurring workflow in an event log, then segment and time its runs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from boothlog.functions.text import classify
from boothlog.operators.phases import MergeableAggregate, compute_phase_durations
from boothlog.operators.segments import segment_closed_by
from boothlog.operators.units import GroupSpec, apply_per_group


@dataclass(frozen=True)
class Workflow:
    """The column names and log messages that define a workflow.

    ``phases`` maps each phase's output column name to its messages, in phase order.
    ``attempts`` lists the messages that count as an attempt, and ``failures`` lists those
    indicating that the attempts failed.
    """

    time: str
    message: str
    phases: Mapping[str, Sequence[str]]
    end_marker: str
    attempts: Sequence[str]
    failures: Sequence[str]

    def measure(self, events: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Split each group into workflow runs (zero-based ``segment_no``) and summarise them.

        For groups that are not oversized, segmentation and aggregation share one shuffle.
        """
        message = col(self.message)

        def segment_and_summarise(df: DataFrame, groups: GroupSpec) -> DataFrame:
            segmented = groups.by_instant(self.time).scan(
                df, segment_no=segment_closed_by(message == self.end_marker)
            )
            return self.summarise(segmented, groups.within("segment_no"))

        phase_messages = [
            text for messages in self.phases.values() for text in messages
        ]
        return apply_per_group(
            events.filter(message.isin(phase_messages)),
            group_keys,
            segment_and_summarise,
        )

    def summarise(
        self, events: DataFrame, runs: GroupSpec, attributes: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate events into one row per workflow run.

        Output columns: the keys of ``runs``, ``attempts``, ``success`` (null with no attempts),
        each phase's duration in seconds, ``seconds_total`` (null if any phase is null),
        ``first_at``, ``last_at``, and the earliest non-null value of each attribute.
        """
        message = col(self.message)
        classified = events.withColumns(
            {
                "phase_no": classify(message, dict(enumerate(self.phases.values()))),
                "attempts": classify(message, {1: self.attempts}, default=0),
                "failed": message.isin(*self.failures),
            }
        )
        aggregates = {
            "attempts": MergeableAggregate("sum", "attempts"),
            "failed": MergeableAggregate("max", "failed"),
        }
        for name in attributes:
            aggregates[name] = MergeableAggregate(
                "min", f"nvl2(`{name}`, struct(`{self.time}`, `{name}`), NULL)"
            )
        return compute_phase_durations(
            classified, runs, self.time, list(self.phases), aggregates
        ).selectExpr(
            *(f"`{name}`" for name in runs.keys),
            "attempts",
            "CASE WHEN attempts > 0 THEN NOT failed END AS success",
            *(f"`{name}`" for name in self.phases),
            " + ".join(f"`{name}`" for name in self.phases) + " AS seconds_total",
            "first_at",
            "last_at",
            *(f"`{name}`.`{name}`" for name in attributes),
        )
