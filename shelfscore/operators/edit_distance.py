"""Exact string similarity joins for a maximum edit distance of one or two.

Two strings within ``k`` edits become equal when up to ``k`` characters are deleted from each, so these
deletion variants serve as blocking keys. Names that share a key are nearly equal, however much boilerplate
the dataset contains. Long names would generate too many variants, so their keys omit whole segments instead.

A string has many variants but few distinct variant prefixes, so *stems* can be shuffled instead of keys. A stem is a
partial variant with deletions only in its prefix, the first ``head`` characters. Stems of equal keys share a prefix.
"""

import operator
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.plans.partitioning import (
    partition_by_load,
    rows_per_task,
    force_repartition,
)
from shelfscore.plans.projection import with_columns_no_pushdown
from shelfscore.plans.scratch import materialize
from shelfscore.plans.skew import MAX_HOT_KEYS, HotKeys, salted_join

# Names longer than _MAX_SHORT_NAME are split into _SEGMENTS segments, and each key omits two of them.
_MAX_SHORT_NAME = 64
_SEGMENTS = 8
# Strings up to this length are passed to Spark's levenshtein without trimming.
_MAX_DIRECT_LENGTH = 48
# Characters consumed from each of the two strings by a substitution, a deletion and an insertion.
_EDITS = ((1, 1), (1, 0), (0, 1))
# Sentinel values of the "deleted" column for text keys and long-name keys.
_OF_TEXT = -1
_OF_LONG = -2
# A prefix this long covers any string that has deletion keys.
_WHOLE = _MAX_SHORT_NAME + 2
# Prefix lengths to try, in order. The first two generate at most 10 and 28 stems per string.
_HEADS = (3, 6, _WHOLE)
_STEM = ("_rest", "_head", "_deletions", "deleted")
# A prefix is hot if it generates more than this fraction of the target number of keys per task.
_CROWDED_SHARE = 1 / 8
_PROBES_PER_CROWDED_HEAD = 50


def join_within_two_edits(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Join rows with a distinct ``text`` to rows with a distinct ``name`` that differs by one or two ``edits``."""
    return _with_edits(_find_candidate_pairs(texts, names, max_edits=2)).filter(
        F.col("edits") > 0
    )


def find_closest_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the closest ``name`` within two ``edits`` for each distinct ``text`` that is not itself a name.

    Ties are broken by most ``books``, then by ascending name. Names that produce a key by deleting the same
    positions align identically with any text, so only the top-ranked one is joined. This limits the names per key,
    even for the empty variant that all short strings share. Few of the many keys occur on both sides, so those
    are found first, using numeric IDs in place of the strings.
    """
    texts, names = (
        materialize(
            df.withColumn(id_col, F.monotonically_increasing_id()), "numbered-strings"
        )
        for df, id_col in ((texts, "text_no"), (names, "name_no"))
    )
    text_keys, short_names, long_names = _build_blocking_keys(
        texts, names, max_edits=2, head=_HEADS[0]
    )
    name_stems = short_names.unionByName(
        long_names.withColumn("deleted", F.lit(_OF_LONG)), allowMissingColumns=True
    )
    text_stems = text_keys.withColumn("deleted", F.lit(None))
    stems = text_stems.select("key", F.col("text_no").alias("number"), *_STEM)
    stems = stems.union(name_stems.select("key", "name_no", *_STEM))
    shared_keys = materialize(
        _find_shared_keys(
            stems,
            _estimate_key_count(texts, "text") + _estimate_key_count(names, "name"),
        ),
        "shared-keys",
    )
    deleted = F.col("deleted")
    text_keys = shared_keys.filter(deleted == _OF_TEXT).join(
        texts.withColumnRenamed("text_no", "number"), "number"
    )
    text_keys = materialize(text_keys.select("key", "text"), "probes")
    matched = shared_keys.join(names.withColumnRenamed("name_no", "number"), "number")
    short_names = matched.filter(deleted >= 0)
    long_names = matched.filter(deleted == _OF_LONG).select("key", "name", "books")

    tie_breaker = F.struct((-F.col("books")).alias("fewer_books"), "name", "books")
    top_names = short_names.groupBy("key", "deleted").agg(
        F.min(tie_breaker).alias("best")
    )
    name_keys = top_names.select("key", "best.name", "best.books").unionByName(
        long_names
    )
    close_matches = _with_edits(_join_on_key(text_keys, name_keys)).filter(
        F.col("edits") > 0
    )
    best_matches = close_matches.groupBy("text").agg(
        F.min(F.struct("edits", tie_breaker.alias("of"))).alias("best")
    )
    return best_matches.select("text", "best.of.name", "best.edits")


def find_edit_or_transposition_pairs(names: DataFrame) -> DataFrame:
    """Find pairs of distinct ``(name, books)`` rows that differ by one edit or an adjacent transposition (``swapped``).

    Each pair is returned as ``name_a < name_b``, with ``books_a`` and ``books_b``.
    """
    candidates = _find_candidate_pairs(
        names.toDF("text", "books_a"), names.toDF("name", "books_b"), max_edits=1
    )
    pairs = _with_edits(candidates.filter(F.col("text") < F.col("name")))
    diff_pos = F.array_position(
        F.zip_with(F.split("text", ""), F.split("name", ""), F.equal_null), False
    ).cast("int")
    is_transposed = (F.col("edits") == 2) & (
        F.overlay("text", F.reverse(F.substring("text", diff_pos, 2)), diff_pos, 2)
        == F.col("name")
    )
    typos = pairs.withColumn("swapped", is_transposed).filter(
        (F.col("edits") == 1) | F.col("swapped")
    )
    return typos.select(
        F.col("text").alias("name_a"),
        F.col("name").alias("name_b"),
        "books_a",
        "books_b",
        "swapped",
    )


def find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Pair distinct ``(name, books)`` rows one edit apart as ``name_a < name_b``, with ``books_a`` and ``books_b``."""
    return (
        find_edit_or_transposition_pairs(names)
        .filter(~F.col("swapped"))
        .drop("swapped")
    )


def _find_candidate_pairs(
    texts: DataFrame, names: DataFrame, max_edits: int
) -> DataFrame:
    text_keys, short_names, long_names = _build_blocking_keys(texts, names, max_edits)
    return _join_on_key(
        text_keys.drop(*_STEM), short_names.drop(*_STEM).unionByName(long_names)
    )


def _build_blocking_keys(
    texts: DataFrame, names: DataFrame, max_edits: int, head: int = _WHOLE
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return texts, short names and long names with one row per ``key``, or per stem if ``head`` is small."""
    texts = force_repartition(texts, "text")
    names = force_repartition(names, "name")
    text_keys = _deletion_keys(
        texts.filter(F.length("text") <= _MAX_SHORT_NAME + max_edits),
        "text",
        max_edits,
        head,
    )
    text_keys = text_keys.unionByName(
        _segment_keys(texts, "text", growths=[-1, 0, 1]), allowMissingColumns=True
    )
    short_names = _deletion_keys(
        names.filter(F.length("name") <= _MAX_SHORT_NAME), "name", max_edits, head
    )
    return text_keys, short_names, _segment_keys(names, "name", growths=[0])


def _estimate_key_count(df: DataFrame, string_col: str) -> int:
    """Estimate the total number of blocking keys for an edit distance of two."""
    length = F.least(F.length(string_col), F.lit(_MAX_SHORT_NAME))
    return df.agg(F.zeroifnull(F.sum((length + 1) * (length + 2)))).first()[0] // 2


def _find_shared_keys(stems: DataFrame, count: int) -> DataFrame:
    """Expand stems into about ``count`` keys and keep those shared by a text (null ``deleted``) and a name.

    Stems are partitioned by prefix and expanded after the shuffle. Hot keys are salted and always kept.
    """
    stems = _split_hot_prefixes(stems)
    hot_keys = HotKeys.find(stems.filter(F.isnotnull("key")), "key")
    key, *salt = hot_keys.salted_key
    # Partitioning by prefix is more skewed than partitioning by key, so double the estimated load.
    partitioned = partition_by_load(
        hot_keys.scatter(stems, by=["number"]), 2 * count, _partition_key(), *salt
    )
    keys = _extend_prefixes(
        partitioned.withColumn("route", _partition_key()), F.lit(_WHOLE)
    ).fillna({"deleted": _OF_TEXT})
    side_mask = F.bit_or(F.when(F.col("deleted") == _OF_TEXT, 1).otherwise(2)).over(
        Window.partitionBy(key, "route", *salt)
    )
    shared_keys = keys.withColumn("sides", side_mask).filter(
        (F.col("sides") == 3) | (hot_keys.shards > 1)
    )
    return shared_keys.select(key, "number", "deleted")


def _partition_key() -> Column:
    """Return a stem's partition key: its blocking key if it has one, otherwise the hash of its prefix."""
    return F.coalesce("key", F.xxhash64(F.substring("_rest", 1, F.col("_head"))))


def _split_hot_prefixes(stems: DataFrame) -> DataFrame:
    """Extend prefixes that would cause partition skew, such as the start of a common first name."""
    limit = _CROWDED_SHARE * rows_per_task(stems.sparkSession)
    keys_per_sample = F.lit(limit / _PROBES_PER_CROWDED_HEAD)
    positions = F.length("_rest") - F.col("_head") + 1
    deletions = F.col("_deletions")
    key_count = (
        F.when(deletions == 2, positions * (positions + 1) / 2)
        .when(deletions == 1, positions)
        .otherwise(1)
    )
    for length in _HEADS[1:]:
        routed = stems.withColumn("route", _partition_key())
        # Sampling affects only the size estimate. Stems are sampled in proportion to their key count.
        sample = routed.filter(
            F.isnull("key") & (F.rand(seed=0) * keys_per_sample < key_count)
        )
        sizes = sample.groupBy("route").agg(
            F.sum(F.greatest(key_count, keys_per_sample)).alias("keys")
        )
        hot_prefixes = HotKeys.from_sizes(sizes, F.col("keys"), "route", limit=limit)
        if not hot_prefixes:
            break
        at_hot_key_limit = F.lit(
            sum(map(len, hot_prefixes.hashes_by_shards.values())) >= MAX_HOT_KEYS
        )
        prefix_length = F.when(
            at_hot_key_limit | (hot_prefixes.shards > 1), length
        ).otherwise(F.col("_head"))
        stems = _extend_prefixes(routed, prefix_length).drop("route")
    return stems


def _join_on_key(text_keys: DataFrame, name_keys: DataFrame) -> DataFrame:
    joined = salted_join(
        text_keys, name_keys.hint("merge"), ["key"], scatter_by=["text"]
    )
    return joined.filter(F.col("text") != F.col("name")).drop("key").distinct()


def _deletion_keys(
    df: DataFrame, string_col: str, max_deletions: int, head: int
) -> DataFrame:
    """Generate a stem for each way to delete up to ``max_deletions`` of the first ``head`` characters."""
    initial_stem = {
        "_rest": F.col(string_col),
        "_head": F.lit(0),
        "_deletions": F.lit(max_deletions),
        "deleted": F.length(string_col),
    }
    return _extend_prefixes(
        df.withColumns(initial_stem | {"key": F.lit(None).cast("long")}),
        F.lit(head),
        max_deletions,
    )


def _extend_prefixes(
    stems: DataFrame, head: Column, max_deletions: int = 2
) -> DataFrame:
    """Extend each prefix to length ``head``, with a row per way to delete up to ``max_deletions`` added characters.

    ``_rest`` holds a stem's current string, ``_deletions`` its remaining deletion budget, and ``deleted`` encodes the
    original length and deleted positions. Once the prefix covers ``_rest``, a hashed ``key`` replaces the string.
    """
    position = F.col("_place")
    variant = F.col("_rest")
    expanded = stems.withColumns(
        {"_place": F.coalesce("_head", F.lit(0)) + 1, "_head": head}
    )
    for _ in range(max_deletions):
        # The position just past the prefix is a sentinel for "no deletion".
        after_prefix = F.when(
            F.col("_deletions") > 0, F.least("_head", F.length(variant)) + 1
        )
        expanded = expanded.withColumn("_last", F.greatest(position, after_prefix))
        expanded = expanded.withColumn(
            "_place", F.explode(F.sequence(position, "_last"))
        )
        updates = {
            "_rest": F.overlay(variant, F.lit(""), position, 1),
            "_deletions": F.col("_deletions") - 1,
            "deleted": F.col("deleted") * 2 * _MAX_SHORT_NAME + position,
        }
        is_deletion = position < F.col("_last")
        expanded = expanded.withColumns(
            {
                name: F.when(is_deletion, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
    is_partial = F.length(variant) > F.col("_head")
    output_columns = {
        "key": F.coalesce("key", F.when(~is_partial, F.xxhash64(variant))),
        "_rest": F.when(is_partial, variant),
        "_deletions": F.when(is_partial, F.col("_deletions")),
    }
    return expanded.withColumns(output_columns).select(*stems.columns)


def _segment_keys(df: DataFrame, string_col: str, growths: list[int]) -> DataFrame:
    """Generate keys for matching long names, letting two segments each change length by a value in ``growths``.

    Two edits affect at most two segments. Each key hashes the substrings before, between and after them.
    """
    first = F.col("_first")
    last = F.col("_last")
    name_length = F.col("_name_size")
    segment_pairs = (
        df.filter(F.length(string_col) - 2 * min(growths) > _MAX_SHORT_NAME)
        .withColumn("_shift", F.explode(F.lit(growths)))
        .withColumn("_last_growth", F.explode(F.lit(growths)))
        .withColumn(
            "_name_size", F.length(string_col) - F.col("_shift") - F.col("_last_growth")
        )
        .withColumn("_first", F.explode(F.sequence(F.lit(0), F.lit(_SEGMENTS - 2))))
        .withColumn("_last", F.explode(F.sequence(first + 1, F.lit(_SEGMENTS - 1))))
    )

    def get_offset(segment: Column) -> Column:
        return F.floor(segment / _SEGMENTS * name_length).cast("int")

    prefix = F.left(string_col, get_offset(first))
    middle = F.substring(
        string_col,
        get_offset(first + 1) + F.col("_shift") + 1,
        get_offset(last) - get_offset(first + 1),
    )
    suffix = F.right(string_col, name_length - get_offset(last + 1))
    return segment_pairs.select(
        *df.columns,
        F.xxhash64(name_length, first, last, prefix, middle, suffix).alias("key")
    )


def _with_edits(pairs: DataFrame) -> DataFrame:
    """Add ``edits``, the edit distance between ``text`` and a different ``name``: 1, 2, or -1 if greater.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so the common prefix and suffix are
    trimmed from long strings. If the remainder is still long, it can only match with one edit at each end.
    """
    left, right = F.col("_one"), F.col("_other")
    is_long = F.greatest(F.length(left), F.length(right)) > _MAX_DIRECT_LENGTH
    diff_pos = F.array_position(
        F.zip_with(F.split(left, ""), F.split(right, ""), F.equal_null), False
    )
    start = F.when(is_long, diff_pos).otherwise(1).cast("int")
    trim_and_reverse = {
        name: F.reverse(F.substr(name, start)) for name in ("_one", "_other")
    }
    trimmed = pairs.withColumns({"_one": F.col("text"), "_other": F.col("name")})
    trimmed = trimmed.withColumns(trim_and_reverse).withColumns(trim_and_reverse)

    def trim_ends(column: Column, front: int, back: int) -> Column:
        return F.substring(column, front + 1, F.length(column) - front - back)

    match_conditions = (
        trim_ends(left, front[0], back[0]) == trim_ends(right, front[1], back[1])
        for front, back in product(_EDITS, repeat=2)
    )
    edits = (
        F.when(~is_long, F.levenshtein(left, right, 2))
        .when(reduce(operator.or_, match_conditions), 2)
        .otherwise(-1)
    )
    return with_columns_no_pushdown(trimmed, edits=edits).drop("_one", "_other")
