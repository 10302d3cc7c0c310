"""The vote segmentation and timing logic applied to clickstream sessions ending in a purchase."""

from pyspark.sql import DataFrame

from boothlog.operators.workflow import Workflow

PURCHASE_WORKFLOW = Workflow(
    time="ts",
    message="event_type",
    phases={
        "seconds_a": ["signup", "click"],
        "seconds_b": ["view", "error"],
        "seconds_c": ["purchase"],
    },
    end_marker="purchase",
    attempts=["view", "error"],
    failures=["error"],
)


def event_segment_statistics(events: DataFrame) -> DataFrame:
    """Return one row per user and segment ending in a purchase, plus any trailing open segment."""
    return PURCHASE_WORKFLOW.measure(events, ["user_id"])
