"""Bin-pack tokenized documents into training sequences, splitting only those that are too long."""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import lengths_to_bounds, cells
from shelfscope.llm.bin_search import pack_lengths
from shelfscope.llm.tasks import ship_package
from shelfscope.operators.ranking import with_row_number
from shelfscope.operators.skew import repartition_wide
from shelfscope.schemas import quoted
from shelfscope.sources.scratch import materialize

CAPACITY = 1024
SHARD_PIECES = 32_768

_ID_BYTES = 4


def split_into_pieces(
    encoded: DataFrame, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Append `end_id` to each row's packed `token_ids` and split them to fit within `capacity`.

    Returns one row per zero-based `piece`, with its `start` in the document, `length` and
    `token_ids`. Null `token_ids` are treated as empty. Only the first piece may be shorter than
    `capacity`. Other columns pass through unless their names collide with the output columns.
    """
    passthrough_columns = encoded.drop("piece", "start", "length", "token_ids").columns
    end_token = F.lit(end_id.to_bytes(_ID_BYTES, "little"))
    terminated_ids = F.concat(F.coalesce("token_ids", F.lit(b"")), end_token)
    num_tokens = F.expr(f"octet_length(ids) div {_ID_BYTES}")
    piece = F.col("piece")
    last_piece = F.floor((num_tokens - 1) / capacity).cast("int")
    end = num_tokens - (last_piece - piece) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    token_ids = F.col("ids").substr(
        (start * _ID_BYTES + 1).cast("int"), ((end - start) * _ID_BYTES).cast("int")
    )
    return (
        encoded.select(
            F.struct(*map(quoted, passthrough_columns)).alias("others"),
            terminated_ids.alias("ids"),
        )
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
        .select(
            "others.*",
            piece,
            start.alias("start"),
            (end - start).alias("length"),
            token_ids.alias("token_ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each row a `sequence_id` and an `offset`.

    Each `length` must be between 1 and `capacity`. Every row is placed, including duplicates, and
    sequences have no gaps. Ties between pieces of equal length are broken arbitrarily. Other
    columns pass through unless their names collide with the output columns.

    Pieces are sorted by length and distributed round-robin to shards of up to `shard_pieces` rows.
    Every shard therefore has the same length distribution, and packing the shards independently
    costs about one extra sequence each.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("item"),
            F.col("length").cast("long").alias("length"),
            F.struct("*").alias("piece"),
        )
    )
    is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    count, invalid_count = indexed.agg(
        F.count("*"), F.count_if(~is_valid_length)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces do not have a length from 1 to {capacity}"
        )
    num_shards = max(1, -(-count // shard_pieces))
    # Break ties on `item` to avoid skew: rows with a frequent length are sorted across many tasks.
    ranked = with_row_number(
        indexed.select("item", "length"), ["length", "item"], "position"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("position")
        sequence_idx, offsets = _compute_placement(shard["length"].to_numpy(), capacity)
        sequence_ids = sequence_idx * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"item": shard["item"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = ranked.withColumn("shard", F.col("position") % num_shards)
    placements = (
        repartition_wide(sharded, ["shard"])
        .groupBy("shard")
        .applyInArrow(pack_shard, "item long, sequence_id long, offset long")
    )
    return indexed.join(placements, "item").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated `token_ids` and piece start `offsets` for each `sequence_id`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _compute_placement(
    sorted_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece, given lengths in ascending order."""
    bins = pack_lengths(sorted_lengths.tolist(), capacity)
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    sequence_idx, piece_idx = cells(np.array([len(bin_items) for bin_items in bins]))
    global_offsets = lengths_to_bounds(lengths)[:-1]
    offsets = global_offsets - global_offsets[np.arange(len(lengths)) - piece_idx]
    order = np.argsort(lengths, kind="stable")
    return sequence_idx[order], offsets[order]
