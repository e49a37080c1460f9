"""Near-duplicate clustering using MinHash LSH and star graphs of candidate edges.

1. Compute every text's signature in one scan. All texts with identical shingle sets collapse into one node.
2. In each bucket, connect the minimum node (the centre) to the others: ``n - 1`` edges instead of all pairs. A
   centre's edges across all its buckets form its star.
3. Verify the edges against the full shingle sets, and compute connected components from those that pass.
4. Two nodes may match each other without matching their centre. If a star's members still span several
   components, each member outside the largest gets its own star, with edges to a few other members that pass
   the bitmap filter. The fan-out grows until all such candidates have been checked. Members of a large star
   that each have too much unique text, such as pages built from one template, are never compared with each other.

Any two matching nodes that share a bucket therefore end up in the same component. Only the texts of nodes that
share a bucket are retained after the first scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.llm.batches import map_texts
from shelfscore.llm.documents import (
    filter_kept_documents,
    select_keyed_texts,
    materialize_with_row_ids,
)
from shelfscore.llm.minhash import MinHash
from shelfscore.operators.components import connected_components
from shelfscore.plans.ordering import top_per_group
from shelfscore.plans.partitioning import partition_by, shuffle_partitions
from shelfscore.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from shelfscore.plans.skew import HotKeys, broadcast_if_small

_INITIAL_FAN_OUT = 16
_FAN_OUT_GROWTH = 64
# Large stars are compared in tiles of about this many nodes per side.
_TILE_SIDE = 256
_TILE_KEY = ["star", "grid", "tile"]


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and the document with that id is kept.
    Texts are never truncated. Null, empty and blank texts match nothing. Duplicate rows get identical results,
    and rows that share only their id are separate documents. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and an empty input returns no rows.
    """
    signatures, nodes = _compute_signatures(docs, minhash)
    edges, edge_count = materialize_with_count(_build_star_edges(nodes), "star-edges")
    texts = _get_endpoint_texts(edges, nodes, docs)
    components = _compute_components(_verify_edges(edges, edge_count, texts, minhash))
    components = _add_missed_links(components, edges, texts, minhash)
    return _assign_component_ids(signatures, nodes, components)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their columns. Duplicate rows appear once."""
    return filter_kept_documents(docs, find_near_duplicates(docs, minhash))


def _compute_signatures(
    docs: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row signatures, and one ``node`` for each distinct shingle set."""
    signature_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    signatures = map_texts(select_keyed_texts(docs), minhash.sign, signature_schema)
    # Empty sets must not match each other, so fall back to the row key as the fingerprint.
    fingerprint = F.coalesce("fingerprint", F.to_json("row_key").cast("binary"))
    signatures = materialize_with_row_ids(
        signatures.withColumn("fingerprint", fingerprint), "signatures"
    )
    distinct_sets = signatures.groupBy("fingerprint").agg(
        F.count("*").alias("copies"),
        F.min("row_key.doc_id").alias("least_id"),
        F.min("row_key").alias("row_key"),
        F.first("buckets").alias("buckets"),
    )
    return signatures, materialize_with_row_ids(distinct_sets, "shingle-sets", "node")


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Build distinct edges from each ``node`` to the centre (``partner``) of each of its buckets."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("partner"), F.count("*").alias("size")
    )
    shared, count = materialize_with_count(buckets.filter(F.col("size") > 1), "buckets")
    hot_keys = HotKeys.from_sizes(shared, F.col("size"), "bucket")
    edges = hot_keys.join(
        members,
        shared if hot_keys else broadcast_if_small(shared, count),
        scatter_by=["node"],
    )
    return (
        edges.filter(F.col("node") != F.col("partner"))
        .select("node", "partner")
        .distinct()
    )


def _get_endpoint_texts(
    edges: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return one ``text`` for each ``node`` that is an edge endpoint."""
    ends = edges.select(F.explode(F.array("node", "partner")).alias("node")).distinct()
    candidates, count = materialize_with_count(
        nodes.select("node", "row_key").join(ends, "node"), "candidates"
    )
    texts = select_keyed_texts(docs).join(
        broadcast_if_small(candidates, count), "row_key"
    )
    return materialize(
        texts.groupBy("node").agg(F.first("text").alias("text")), "candidate-texts"
    )


def _verify_edges(
    edges: DataFrame, count: int, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Filter ``count`` distinct edges to those whose exact Jaccard similarity meets the threshold."""
    ends = edges.select(
        F.struct("node", "partner").alias("edge"),
        F.explode(F.array("node", "partner")).alias("node"),
    )
    hot_keys = HotKeys.find(ends, "node", at_most=count)
    with_texts = hot_keys.join(
        ends if hot_keys else broadcast_if_small(ends, 2 * count),
        texts,
        scatter_by=["edge"],
    )
    pairs = (
        partition_by(with_texts, "edge")
        .groupBy("edge")
        .agg(F.min("text").alias("one"), F.max("text").alias("two"))
    )
    compared = map_texts(pairs, minhash.linked, "linked boolean", texts=["one", "two"])
    return compared.filter("linked").select("edge.node", "edge.partner")


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize(
        connected_components(edges.toDF("node", "neighbour")), "components"
    )


def _add_missed_links(
    components: DataFrame, edges: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Merge components connected by a match between two non-centre members of the same star."""
    members = _get_star_members(edges, texts, minhash)
    bitmaps = None
    fan_out = _INITIAL_FAN_OUT
    while True:
        members, count = materialize_with_count(
            _find_unresolved_members(members, components), "unsettled"
        )
        if not count:
            return components
        if bitmaps is None:
            node_ids = broadcast_if_small(members.select("node").distinct(), count)
            bitmaps = map_texts(
                texts.join(node_ids, "node"),
                minhash.bitmaps,
                "n_shingles bigint, bitmap binary",
            )
            bitmaps = materialize(bitmaps, "bitmaps")
        star_edges = _build_fan_out_edges(
            members.join(bitmaps, "node"), minhash, fan_out
        )
        pairs, metrics = materialize_with_metrics(
            star_edges, "own-stars", count=F.count("*"), widest=F.max("place")
        )
        if not metrics["count"]:
            return components
        verified, count = materialize_with_count(
            _verify_edges(pairs, metrics["count"], texts, minhash), "confirmed"
        )
        if count:
            components = _compute_components(components.union(verified))
        if metrics["widest"] < fan_out:
            return components
        fan_out *= _FAN_OUT_GROWTH


def _get_star_members(
    edges: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return one row per ``star`` and member ``node``, with a ``loose`` flag. Two loose nodes cannot match.

    A node is loose if its unique shingles (those found in no other member of a large star) exceed its half of the
    symmetric difference allowed by the threshold.
    """
    members = edges.withColumnRenamed("partner", "star")
    sizes = members.groupBy("star").agg(F.count("*").alias("size"))
    large, metrics = materialize_with_metrics(
        sizes.filter(F.col("size") > _TILE_SIDE), "large-stars", all=F.sum("size")
    )
    if not metrics["all"]:
        return members.withColumn("loose", F.lit(False))
    members = HotKeys.from_sizes(large, F.col("size"), "star").join(
        members, large, scatter_by=["node"], how="left"
    )
    large_star_nodes = broadcast_if_small(
        members.filter(F.isnotnull("size")), metrics["all"]
    )
    sets = map_texts(
        texts.join(large_star_nodes, "node", "left_semi"),
        minhash.shingle_lists,
        "shingles array<bigint>",
    )
    shingles = sets.withColumn("total", F.size("shingles")).withColumn(
        "shingles", F.explode("shingles")
    )
    shingle_frequencies = shingles.groupBy("shingles").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("total").cast("long").alias("total"),
    )
    unique_counts = (
        shingle_frequencies.filter(F.col("holders") == 1)
        .groupBy("node", "total")
        .count()
    )
    is_loose = (
        F.isnotnull("size")
        & F.isnotnull("count")
        & ~minhash.within_threshold(F.col("total"), F.col("count"))
    )
    return members.join(unique_counts, "node", "left").select(
        "star", "node", is_loose.alias("loose")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of stars that may still contain an undetected match, with per-star statistics.

    These are the star's ``largest`` component, its member count (``size``), the count outside that component
    (``strays``), and how many of each are not loose (``tight`` and ``tight_strays``).
    """
    labelled = members.select("star", "node", "loose").join(components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node")), "members"
    )
    component_sizes = labelled.groupBy("star", "component").agg(
        F.count("*").alias("size"), F.count_if(~F.col("loose")).alias("tight")
    )
    stars = component_sizes.groupBy("star").agg(
        F.sum("size").alias("size"),
        F.sum("tight").alias("tight"),
        F.max(F.struct("size", "tight", "component")).alias("largest"),
    )
    stars = stars.withColumns(
        {
            "strays": F.col("size") - F.col("largest.size"),
            "tight_strays": F.col("tight") - F.col("largest.tight"),
            "largest": F.col("largest.component"),
        }
    )
    unresolved = materialize(
        stars.filter((F.col("strays") > 0) & (F.col("tight") > 0)), "mixed-stars"
    )
    return HotKeys.from_sizes(unresolved, F.col("size"), "star").join(
        labelled, unresolved, scatter_by=["node"]
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition each star's pairwise comparisons into two grids of tiles.

    Members outside the largest component are queries (``seeks`` is true). One ``grid`` compares non-loose queries
    with all members, and the other compares loose queries with non-loose members. Each query is replicated to every
    ``tile`` in one row of its grid, and each target to every tile in one column.
    """
    is_loose_grid = F.col("grid")
    n_queries = F.when(
        is_loose_grid, F.col("strays") - F.col("tight_strays")
    ).otherwise(F.col("tight_strays"))
    n_targets = F.when(is_loose_grid, F.col("tight")).otherwise(F.col("size"))
    n_rows = F.ceil(n_queries / _TILE_SIDE)
    n_cols = F.ceil(n_targets / _TILE_SIDE)
    row_start = F.pmod(F.xxhash64("node"), n_rows) * n_cols
    column = F.pmod(F.xxhash64("node"), n_cols)
    queries = members.filter(F.col("component") != F.col("largest")).withColumn(
        "grid", F.col("loose")
    )
    queries = queries.withColumn(
        "tile", F.explode(F.sequence(row_start, row_start + n_cols - 1))
    )
    loose_grid_targets = members.filter(~F.col("loose")).withColumn("grid", F.lit(True))
    targets = members.withColumn("grid", F.lit(False)).union(loose_grid_targets)
    targets = targets.withColumn(
        "tile",
        F.explode(F.when(n_rows > 0, F.sequence(column, n_rows * n_cols - 1, n_cols))),
    )
    tiles = queries.withColumn("seeks", F.lit(True)).union(
        targets.withColumn("seeks", F.lit(False))
    )
    return tiles.select(
        *_TILE_KEY, "seeks", "node", "component", "n_shingles", "bitmap"
    )


def _build_fan_out_edges(
    members: DataFrame, minhash: MinHash, fan_out: int
) -> DataFrame:
    """Build distinct edges from each query node to its ``fan_out`` closest candidates, with their rank as ``place``."""
    tiles = materialize(_assign_tiles(members), "tiles")
    # Tile sizes are skewed. Range partitioning balances rows per task, which hash partitioning would leave to chance.
    tiles = tiles.repartitionByRange(
        shuffle_partitions(members.sparkSession), *_TILE_KEY
    )
    candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: minhash.closest_partners(tile, fan_out),
        "node bigint, partner bigint, distance double",
    )
    top_candidates = top_per_group(
        candidates.distinct(), ["node"], ["distance", "partner"], fan_out
    )
    ends = F.least("node", "partner").alias("node"), F.greatest(
        "node", "partner"
    ).alias("partner")
    return top_candidates.groupBy(*ends).agg(F.max("place").alias("place"))


def _assign_component_ids(
    signatures: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each row with the minimum document id in its node's component."""
    members = nodes.join(components, "node", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "node").alias("component")
    )
    members = materialize(members, "classes")
    labels = materialize(
        members.groupBy("component").agg(
            F.min("least_id").alias("component_id"), F.count("*").alias("size")
        ),
        "names",
    )
    labelled = HotKeys.from_sizes(labels, F.col("size"), "component").join(
        members, labels, scatter_by=["fingerprint"]
    )
    joined = HotKeys.from_sizes(nodes, F.col("copies"), "fingerprint").join(
        signatures, labelled, scatter_by=["row"]
    )
    is_canonical = F.col("row_key.doc_id").eqNullSafe(F.col("component_id"))
    return joined.select(
        "row_key.doc_id",
        "n_shingles",
        "component_id",
        is_canonical.alias("kept"),
        "row_key",
    )
