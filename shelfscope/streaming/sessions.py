"""Sessionize reviewer activity from a stream of out-of-order reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.operators.cleaning import select_dated_fields
from shelfscope.operators.reviewers import (
    SESSION_GAP_DAYS,
    daily_intervals,
    merge_intervals,
)
from shelfscope.operators.skew import selective_join
from shelfscope.schemas import RAW_REVIEW, project_schema
from shelfscope.sources.scratch import materialize
from shelfscope.sources.steps import Step, StepStore, consolidate_changes, with_weight
from shelfscope.streaming.sinks import create_step_writer

FIELDS = project_schema(RAW_REVIEW, "reviewerID", "reviewTime")

_KEY_COLUMNS = ("reviewerID",)


def reviewer_sessions(
    raw_reviews: DataFrame, store: str, gap_days: int = SESSION_GAP_DAYS
) -> DataStreamWriter:
    """Merge each batch into its reviewers' sessions, and write only the sessions that change.

    Spark's session windows would either drop late reviews or emit all sessions with every batch.
    """

    def process_batch(batch: DataFrame, state: StepStore, step: Step) -> None:
        if step.is_first:
            changes = with_weight(merge_intervals(daily_intervals(batch), gap_days), 1)
        else:
            intervals = materialize(daily_intervals(batch))
            reviewer_ids = intervals.select(*_KEY_COLUMNS)
            stored = selective_join(
                state.ledger("sessions", reviewer_ids),
                reviewer_ids,
                _KEY_COLUMNS,
                "left_semi",
            )
            before = consolidate_changes(stored).drop("weight")
            after = merge_intervals(before.unionByName(intervals), gap_days)
            changes = consolidate_changes(
                with_weight(after, 1).unionByName(with_weight(before, -1))
            )
        step.add_to_ledger("sessions", changes, _KEY_COLUMNS)

    return create_step_writer(
        select_dated_fields(raw_reviews, FIELDS), store, process_batch
    )


def read_reviewer_sessions(spark: SparkSession, store: str) -> DataFrame:
    """Read all current sessions, including open ones."""
    return consolidate_changes(StepStore(spark, store).ledger("sessions")).drop(
        "weight"
    )
