"""A sink that commits each micro-batch as one step of a `StepStore`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.sources.files import join_path
from shelfscope.sources.scratch import scratch_scope
from shelfscope.sources.steps import Step, StepStore


def create_checkpointed_writer(stream: DataFrame, output_path: str) -> DataStreamWriter:
    """Create a writer that checkpoints inside its output path, so both are deleted together."""
    return stream.writeStream.option(
        "checkpointLocation", join_path(output_path, "_checkpoint")
    )


def create_step_writer(
    stream: DataFrame,
    store: str,
    process_batch: Callable[[DataFrame, StepStore, Step], None],
) -> DataStreamWriter:
    """Create a writer that calls `process_batch` with each batch, the store and the step to write.

    Writes are idempotent: a batch replayed after a restart is skipped if its step was committed.
    """
    own_steps: set[int] = set()

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        state = StepStore(batch.sparkSession, store, own_steps)
        expected_batch_id = state.next_step()
        if batch_id > expected_batch_id:
            raise FileNotFoundError(f"{store} lacks the steps before batch {batch_id}")
        if batch_id < expected_batch_id:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch.sparkSession), state.step() as step:
            process_batch(batch, state, step)

    return create_checkpointed_writer(stream, store).foreachBatch(commit_batch)


def create_snapshot_writer(
    aggregate: DataFrame, store: str, name: str
) -> DataStreamWriter:
    """Create a writer that saves a full snapshot of a small streaming aggregate on each batch."""
    writer = create_step_writer(
        aggregate, store, lambda batch, _, step: step.write_snapshot(name, batch)
    )
    return writer.outputMode("complete")
