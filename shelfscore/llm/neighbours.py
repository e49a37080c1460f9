"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, ICDE 2001).

1. Deduplicate identical vectors into one point, so a heavily repeated vector costs no more than any other.
2. Sort by Hilbert key, using range partitioning, to get each point's position on each of several curves.
3. Run a brute-force search for a few probe queries. The position gap between a probe and its true neighbours,
   minimized over the curves, determines the search radius (``reach``) needed for the target recall.
4. Split the curves into equal-sized windows. Each query searches its own and the neighbouring windows on every
   curve, and the candidates are merged and reranked by exact distance.

Structured data needs only a small radius. For vectors distributed uniformly in a high-dimensional space, the radius
grows to a sizeable fraction of each curve, so the search gets more expensive instead of silently losing recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.llm.batches import RaggedArray, split_by_key
from shelfscore.llm.documents import materialize_with_row_ids
from shelfscore.llm.hilbert import ShiftedCurves
from shelfscore.plans.ordering import top_per_group, with_global_row_number
from shelfscore.plans.partitioning import shuffle_partitions
from shelfscore.plans.scratch import materialize
from shelfscore.plans.skew import HotKeys

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_MIN_WINDOW = 32
_MAX_WINDOW = 4096
# Maximum number of pairwise distances to compute at a time.
_BLOCK_PAIRS = 1 << 21


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings: the number of ``curves``, the number of ``axes`` per curve, and the recall target.

    The search radius is the smallest that achieves ``target_recall`` on a sample of up to ``probes`` queries.
    """

    curves: int = 16
    axes: int = 16
    target_recall: float = 0.97
    probes: int = 100
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``, the double-precision Euclidean distance. Ties are broken by the smaller id,
    and a query never matches its own id.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, has a null or non-finite component,
    or does not have the most common dimension in ``vectors``. Duplicate rows count once, and an id with several
    vectors is scored by its nearest one. A query with fewer than ``k`` candidates returns all of them, and empty
    inputs produce no rows.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    modal_dim = (
        vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if modal_dim is None:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    vectors, queries = (
        df.filter(F.size("embedding") == modal_dim["length"])
        for df in (vectors, queries)
    )

    points = _distinct_points(vectors, queries, k)
    curves, point_count = _fit_curves(points, config)
    index = _with_curve_positions(points, curves, point_count)
    reach = _calibrate_search_window(index, k, config)
    neighbours = materialize(
        _search_windows(index, point_count, reach, k), "neighbours"
    )

    query_points = points.filter(F.col("askers") > 0).select(
        "point", "embedding", "askers"
    )
    hot_keys = HotKeys.from_sizes(query_points, F.col("askers"), "embedding")
    join_key = F.col("embedding").cast(points.schema["embedding"].dataType)
    keyed_queries = queries.select(F.col("vec_id").alias("query_id"), join_key)
    joined = hot_keys.join(
        keyed_queries, query_points.join(neighbours, "point"), scatter_by=["query_id"]
    )
    candidates = joined.select("query_id", F.inline("nearest")).filter(
        F.col("vec_id") != F.col("query_id")
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_per_group(deduplicated, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    ids = F.col("vec_id").cast("long")
    return df.filter(ids.isNotNull() & is_finite & is_nonzero).select(
        ids.alias("vec_id"), "embedding"
    )


def _distinct_points(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each distinct ``embedding`` with its query count (``askers``) and its ``k + 1`` smallest ``ids``.

    No other ids can appear in a result.
    """
    candidates = top_per_group(
        vectors.distinct(), ["embedding"], ["vec_id"], k + 1
    ).drop("place")
    combined = candidates.unionByName(
        queries.select("embedding"), allowMissingColumns=True
    )
    points = combined.groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"),
        F.count_if(F.isnull("vec_id")).alias("askers"),
    )
    return materialize_with_row_ids(points, "points", "point")


def _fit_curves(
    points: DataFrame, config: CurveSearchConfig
) -> tuple[ShiftedCurves, int]:
    """Return curves centred on the points, along with the point count."""
    components = points.select(F.posexplode("embedding").alias("axis", "value"))
    moments = (
        components.groupBy("axis")
        .agg(F.avg("value"), F.var_pop("value"), F.count("*"))
        .collect()
    )
    _, means, variances, counts = zip(*sorted(moments))
    stddev = math.sqrt(np.mean(variances))
    return (
        ShiftedCurves(np.array(means), stddev, config.curves, config.axes, config.seed),
        counts[0],
    )


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def _with_curve_positions(
    points: DataFrame, curves: ShiftedCurves, point_count: int
) -> DataFrame:
    """Add a ``positions`` column with each point's 0-based position on every curve."""

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_embedding_matrix(batch)
            for curve in range(len(curves)):
                keys = curves.keys(vectors, curve)
                binary = (
                    RaggedArray(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
                    .to_binary()
                    .cast(pa.binary())
                )
                yield pa.record_batch(
                    {
                        "point": batch["point"],
                        "curve": np.full(len(keys), curve),
                        "key": binary,
                    }
                )

    keyed = points.select("point", "embedding").mapInArrow(
        compute_curve_keys, "point bigint, curve bigint, key binary"
    )
    ordered = with_global_row_number(
        materialize(keyed, "curve-keys"), ["curve", "key", "point"]
    )
    row_numbers = ordered.groupBy("point").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )
    positions = F.transform("places", lambda row_number: (row_number - 1) % point_count)
    return materialize(
        points.join(row_numbers.select("point", positions.alias("positions")), "point"),
        "curve-index",
    )


def _find_nearest(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int
) -> Iterator[tuple]:
    """Yield the row indices and exact distances of each query's ``count`` nearest vectors, breaking ties by ``ids``.

    Candidates are shortlisted with a matrix product, with a tolerance for its rounding error.
    """
    sq_norms = np.square(vectors).sum(axis=1)
    kth = min(count, len(vectors)) - 1
    for block in np.array_split(
        queries, math.ceil(len(queries) * len(vectors) / _BLOCK_PAIRS)
    ):
        approx = sq_norms - 2 * block @ vectors.T
        tolerance = (
            8
            * vectors.shape[1]
            * np.finfo(float).eps
            * (sq_norms.max() + np.square(block).sum(axis=1))
        )
        for query, is_pruned in zip(
            block, approx > (np.partition(approx, kth)[:, kth] + tolerance)[:, None]
        ):
            candidates = np.flatnonzero(~is_pruned)
            # Sum sequentially so that a pair gets exactly the same distance in every window.
            distances = np.sqrt(
                np.square(vectors[candidates] - query).cumsum(axis=1)[:, -1]
            )
            top_k = np.lexsort((ids[candidates], distances))[:count]
            yield candidates[top_k], distances[top_k]


def _match_neighbours(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and distances for each query's ``count`` nearest candidates."""
    min_ids = candidates["ids"].values.to_numpy()[
        candidates["ids"].offsets.to_numpy()[:-1]
    ]
    rows, distances = zip(
        *_find_nearest(
            _to_embedding_matrix(queries),
            _to_embedding_matrix(candidates),
            min_ids,
            count,
        )
    )
    return (
        np.arange(len(queries)).repeat(len(rows[0])),
        np.concatenate(rows),
        np.concatenate(distances),
    )


def _calibrate_search_window(
    index: DataFrame, k: int, config: CurveSearchConfig
) -> int:
    """Return the search radius, in curve positions, at which the probe queries achieve the target recall."""
    sample = (
        index.filter(F.col("askers") > 0)
        .orderBy(F.xxhash64("embedding"))
        .limit(config.probes)
        .toArrow()
    )
    if not len(sample):
        return k
    (probes,) = sample.combine_chunks().to_batches()

    def get_positions(batch: pa.RecordBatch) -> np.ndarray:
        return batch["positions"].flatten().to_numpy().reshape(len(batch), -1)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_idx, match_idx, scores = _match_neighbours(probes, batch, k + 1)
            gap = np.abs(
                get_positions(probes)[probe_idx] - get_positions(batch)[match_idx]
            ).min(axis=1)
            yield pa.record_batch({"probe": probe_idx, "score": scores, "gap": gap})

    matches = index.filter(F.size("ids") > 0).mapInArrow(
        search_brute_force, "probe bigint, score double, gap bigint"
    )
    gaps = (
        top_per_group(matches.filter(F.col("gap") > 0), ["probe"], ["score", "gap"], k)
        .toArrow()["gap"]
        .to_numpy()
    )
    return (
        max(k, int(np.quantile(gaps, config.target_recall, method="higher")))
        if len(gaps)
        else k
    )


def _search_windows(
    index: DataFrame, point_count: int, reach: int, k: int
) -> DataFrame:
    """Return the ``k + 1`` ``nearest`` ids for each query ``point``, across all windows within ``reach`` positions."""
    width = min(_MAX_WINDOW, max(_MIN_WINDOW, reach // 2))
    last_window = (point_count - 1) // width
    exploded = index.select("*", F.posexplode("positions").alias("curve", "position"))
    position = F.col("position")
    curve_offset = F.col("curve").cast("long") * (last_window + 1)
    window_ids = F.sequence(
        curve_offset + F.greatest(F.floor((position - reach) / width), F.lit(0)),
        curve_offset + F.least(F.floor((position + reach) / width), F.lit(last_window)),
    )
    # A window's points get an even slot and its queries the next, so a task buffers one window and streams the queries.
    data_points = exploded.filter(F.size("ids") > 0).withColumn(
        "slot", 2 * (curve_offset + F.floor(position / width))
    )
    query_points = exploded.filter(F.col("askers") > 0).withColumn(
        "slot", F.explode(window_ids)
    )
    slots = data_points.unionByName(
        query_points.withColumn("slot", 2 * F.col("slot") + 1)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_by_key(batch, batch["slot"].to_numpy())
        )
        window_slot, window = None, None
        for slot, group in groupby(chunks, lambda chunk: chunk["slot"][0].as_py()):
            if slot % 2 == 0:
                window_slot = slot
                window = pa.concat_batches(group)
            elif window_slot == slot - 1:
                for queries in group:
                    query_idx, match_idx, scores = _match_neighbours(
                        queries, window, k + 1
                    )
                    yield pa.record_batch(
                        {
                            "point": queries["point"].take(query_idx),
                            "ids": window["ids"].take(match_idx),
                            "score": scores,
                        }
                    )

    candidates = (
        slots.select("slot", "point", "ids", "embedding")
        .repartitionByRange(
            shuffle_partitions(index.sparkSession), F.shiftright("slot", 1)
        )
        .sortWithinPartitions("slot")
        .mapInArrow(search_partition, "point bigint, ids array<bigint>, score double")
        .select("point", "score", F.explode("ids").alias("vec_id"))
    )
    ranked = candidates.withColumn(
        "place",
        F.dense_rank().over(Window.partitionBy("point").orderBy("score", "vec_id")),
    )
    nearest = F.collect_set(F.struct("vec_id", "score"))
    return (
        ranked.filter(F.col("place") <= k + 1)
        .groupBy("point")
        .agg(nearest.alias("nearest"))
    )
