"""Test that the number of Python workers and their memory usage stay bounded."""

import pyarrow as pa
from pyspark.sql import functions as F

from shelfscope.llm.near_duplicates import near_duplicates
from shelfscope.llm.tasks import map_batches
from tests.support import plan_of, recorded_writes, rows, table


def test_link_verification_and_merging_run_in_separate_stages(spark):
    # Synthetic texts that differ only in their last word.
    passage = " ".join(f"word{i}" for i in range(100))
    docs = table(
        spark, "doc_id long, text string", [(1, f"{passage} a"), (2, f"{passage} b")]
    )
    with recorded_writes() as written_dfs:
        assert rows(near_duplicates(docs), "doc_id", "component_id") == [(1, 1), (2, 1)]
    stages = [stage for df in written_dfs for stage in plan_of(df).split("Exchange")]
    assert max(stage.count("MapInArrow") for stage in stages) == 1


def test_long_texts_are_sent_to_python_in_small_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(300, numPartitions=1).select(
        F.repeat(F.lit("a"), 100_000).alias("text")
    )
    batch_sizes = [
        row.bytes
        for row in map_batches(texts_df, get_batch_sizes, "bytes long").collect()
    ]
    assert sum(batch_sizes) >= 30_000_000 and max(batch_sizes) < 3_000_000
