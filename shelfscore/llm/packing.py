"""Pack documents into training sequences of several allowed lengths using variable-capacity best-fit bin packing.

Only documents that exceed the maximum sequence length are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are then packed, longest first, into a single pool of open sequences of all lengths:

- each piece is assigned to the open sequence with the least remaining capacity that fits it;
- if none fits, a new sequence is opened at the length with the lowest cost per token that fits the piece;
- finally, each sequence is shrunk to the cheapest length that fits its contents.

Pieces are shuffled by hash and split into equal-sized shards, so every shard has the same length distribution.
Shards are packed independently, which wastes little more than one partially filled sequence per shard.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.llm.documents import materialize_with_row_ids
from shelfscore.plans.ordering import with_global_row_number


def training_cost(length: int) -> float:
    """Return a sequence's cost in tokens: a fixed overhead, plus its length, plus a quadratic attention term."""
    return 64 + length + length * length / 65536


DEFAULT_COSTS = {
    length: training_cost(length) for length in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_SCHEMA = "doc_id bigint, first_token bigint, n_tokens bigint, sequence_id bigint, position bigint, sequence_length bigint"


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in the given order. Returns each piece's sequence id and position, and each sequence's length."""
    capacities = sorted(costs)
    eligible_capacities = [capacities[start:] for start in range(len(capacities))]
    initial_lengths = [
        min(options, key=lambda length: (costs[length] / length, -length))
        for options in eligible_capacities
    ]
    final_lengths = [
        min(options, key=costs.__getitem__) for options in eligible_capacities
    ]

    sequence_ids, positions, used_tokens = [], [], []
    open_sequences: list[tuple[int, int]] = []
    for length in lengths:
        best_fit_idx = bisect_left(open_sequences, (length, 0))
        if best_fit_idx < len(open_sequences):
            remaining, sequence_id = open_sequences.pop(best_fit_idx)
        else:
            remaining = initial_lengths[bisect_left(capacities, length)]
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        positions.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        if remaining > length:
            insort(open_sequences, (remaining - length, sequence_id))
    return (
        sequence_ids,
        positions,
        [final_lengths[bisect_left(capacities, n_tokens)] for n_tokens in used_tokens],
    )


def pack_sequences(
    sizes: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    separator_tokens: int = 1,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to sequences. ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``doc_id``, the piece's ``first_token`` and ``n_tokens`` within its document, and its
    ``sequence_id``, ``position`` and ``sequence_length``. Each document gets ``separator_tokens`` trailing tokens.
    Null or negative counts are treated as 0, and a document with no tokens at all gets one row with a null sequence.
    Duplicate rows are packed separately. Ties between equal-length pieces are broken by a hash of their id, so the
    result is independent of the input partitioning. Other columns are ignored, and empty input produces no rows.
    """
    if not costs or min(*costs, shard_pieces) < 1:
        raise ValueError(
            "there must be permitted lengths, and they and shard_pieces must be positive"
        )
    max_length = max(costs)
    total = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)) + separator_tokens
    docs = materialize_with_row_ids(
        sizes.select(
            F.col("doc_id").cast("long").alias("doc_id"), total.alias("total")
        ),
        "sizes",
    )
    start_offsets = F.sequence(F.lit(0), F.col("total") - 1, F.lit(max_length))
    pieces = docs.filter(F.col("total") > 0).withColumn(
        "first_token", F.explode(start_offsets)
    )
    pieces = pieces.withColumn(
        "n_tokens", F.least(F.col("total") - F.col("first_token"), F.lit(max_length))
    )
    shuffled = with_global_row_number(
        pieces, [F.xxhash64("doc_id", "first_token", "n_tokens"), "row"]
    )
    shard = F.floor((F.col("place") - 1) / shard_pieces).alias("shard")

    def pack_shard(shard_rows: pa.Table) -> pa.Table:
        ordered = shard_rows.sort_by(
            [("n_tokens", "descending"), ("place", "ascending")]
        )
        sequence_ids, positions, lengths = map(
            np.array, pack_best_fit(ordered["n_tokens"].to_pylist(), costs)
        )
        return pa.table(
            {name: ordered[name] for name in ("doc_id", "first_token", "n_tokens")}
            | {"sequence_id": ordered["shard"][0].as_py() * shard_pieces + sequence_ids}
            | {"position": positions, "sequence_length": lengths[sequence_ids]}
        )

    placements = (
        shuffled.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )
    empty_docs = docs.filter(F.col("total") == 0).selectExpr(
        "doc_id", "total AS first_token", "total AS n_tokens"
    )
    return placements.unionByName(empty_docs, allowMissingColumns=True)


def pack_tokens(
    encoded: DataFrame, separator_id: int, costs: Mapping[int, float] = DEFAULT_COSTS
) -> DataFrame:
    """Build training sequences from tokenized documents (``doc_id``, ``ids``) using :func:`pack_sequences`.

    Returns ``sequence_id``, its ``ids`` padded with the separator to an allowed length, and its ordered ``pieces``.
    Each piece has ``position``, ``n_tokens`` and ``doc_id``, from which attention and loss masks can be derived.
    Every row is packed regardless of its id, and a null ``ids`` array is treated as an empty document.
    """
    ids_with_sep = F.array_append(F.coalesce("ids", F.array()), separator_id)
    docs = materialize_with_row_ids(
        encoded.select(
            "doc_id", ids_with_sep.alias("ids"), F.size(ids_with_sep).alias("n_tokens")
        ),
        "tokens",
    )
    placements = pack_sequences(
        docs.select(F.col("row").alias("doc_id"), "n_tokens"), costs, separator_tokens=0
    )
    joined = placements.withColumnRenamed("doc_id", "row").join(
        docs.drop("n_tokens"), "row"
    )
    ids = F.slice(
        "ids", (F.col("first_token") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    pieces = F.sort_array(
        F.collect_list(F.struct("position", "n_tokens", "doc_id", ids.alias("ids")))
    )
    pad_length = (F.col("sequence_length") - F.sum("n_tokens")).cast("int")
    sequences = joined.groupBy("sequence_id", "sequence_length").agg(
        pieces.alias("pieces"), pad_length.alias("room")
    )
    return sequences.select(
        "sequence_id",
        F.concat(
            F.flatten("pieces.ids"), F.array_repeat(F.lit(separator_id), "room")
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
