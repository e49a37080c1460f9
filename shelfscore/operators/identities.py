"""Entity resolution for authors: map name variants to one canonical identity."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.numbers import clip
from shelfscore.functions.text import author_names, fold_accents, squeeze
from shelfscore.operators.authors import count_books_per_author, explode_authors
from shelfscore.operators.edit_distance import find_edit_or_transposition_pairs
from shelfscore.operators.search import search_result_order
from shelfscore.plans.scratch import materialize
from shelfscore.plans.skew import salted_join

# Minimum evidence score, in bits, to treat one spelling as a typo of another.
TYPO_EVIDENCE_THRESHOLD = 2.5
TRANSPOSITION_WEIGHT = 3.0
SHARED_CONTEXT_WEIGHT = 6.0
# A word is equally likely to be a typo or a distinct name when its correction is 2**TYPO_RARITY times as frequent.
TYPO_RARITY = 4.0
# Minimum share of all candidates' books that a full name needs for a short form to resolve to it.
INITIAL_DOMINANCE = 0.9


def _normalize_name(name: Column | str) -> Column:
    """Normalize a name by removing accents and periods and collapsing whitespace."""
    return F.coalesce(
        F.nullif(fold_accents(squeeze(F.translate(name, ".", " "))), F.lit("")), name
    )


def _build_context_hashes(books: DataFrame) -> DataFrame:
    """Return title, co-author set and byline hashes per ``spelling``, flagging bylines with ``is_byline``."""
    names = F.array_distinct(F.transform(author_names("authors"), _normalize_name))
    bylines = books.select(
        F.nullif(squeeze("title"), F.lit("")).alias("title"), names.alias("names")
    )
    byline_hash = F.aggregate(
        "names",
        F.lit(0).cast("long"),
        lambda acc, name: acc.bitwiseXOR(F.xxhash64(name)),
    )
    mentions = bylines.withColumn(
        "byline", F.when(F.size("names") > 1, byline_hash)
    ).select(
        F.when(F.isnotnull("title"), F.xxhash64(F.lit("title"), "title")).alias(
            "title"
        ),
        "byline",
        F.explode("names").alias("spelling"),
    )
    coauthor_hash = F.col("byline").bitwiseXOR(F.xxhash64("spelling"))
    contexts = mentions.select(
        "spelling",
        F.posexplode(F.array("byline", "title", coauthor_hash)).alias(
            "kind", "context"
        ),
    )
    return (
        contexts.dropna()
        .select("spelling", "context", (F.col("kind") == 0).alias("is_byline"))
        .distinct()
    )


def _find_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Return pairs of spellings one edit or transposition apart, as ``rare`` and ``common`` structs.

    Each struct includes the differing ``word`` and the number of spellings that contain it (``bearers``).
    """
    words = spellings.select(
        F.explode(F.array_distinct(F.split("spelling", " "))).alias("word")
    )
    word_counts = materialize(words.groupBy("word").count(), "bearers")

    def extract_initials_and_numbers(name: str) -> Column:
        """Extract initials and numbers, where a one-character difference indicates a different person."""
        return F.regexp_extract_all(name, F.lit(r"(?U)(?<!\S)\w(?!\S)|\d+"), 0)

    def diff_words(side: str, other_side: str) -> Column:
        return F.array_join(
            F.array_except(
                F.split(f"name_{side}", " "), F.split(f"name_{other_side}", " ")
            ),
            " ",
        )

    pairs = find_edit_or_transposition_pairs(spellings).filter(
        extract_initials_and_numbers("name_a") == extract_initials_and_numbers("name_b")
    )
    pairs = materialize(
        pairs.withColumns(
            {"word_a": diff_words("a", "b"), "word_b": diff_words("b", "a")}
        ),
        "close-names",
    )
    for side in "ab":
        side_counts = word_counts.toDF(f"word_{side}", f"bearers_{side}")
        pairs = salted_join(
            pairs, side_counts, [f"word_{side}"], ["name_a"], how="left"
        ).fillna({f"bearers_{side}": 1})
    fields = "books", "bearers", "name", "word"
    side_structs = [
        F.struct(*(F.col(f"{field}_{side}").alias(field) for field in fields))
        for side in "ab"
    ]
    return pairs.select(
        F.least(*side_structs).alias("rare"),
        F.greatest(*side_structs).alias("common"),
        "swapped",
    )


def _typo_evidence(rare: Column, common: Column) -> Column:
    """Score the evidence, in bits, that ``rare`` is a typo of ``common``, ignoring shared context.

    Typos rarely repeat and are more likely for frequently used names. One-letter differences are often
    coincidental in short words, and in a vowel or the first or last letter of long names. A word that appears
    in about as many names as its candidate correction is probably a distinct name.
    """

    def words_match_on(key_fn: Callable[[Column], Column]) -> Column:
        return key_fn(rare["word"]) == key_fn(common["word"])

    frequency_score = F.least(
        F.log2(common["books"]) - 2 * F.log2(rare["books"]), F.lit(4)
    )
    length = F.greatest(F.length(rare["word"]), F.length(common["word"]))
    same_ends = words_match_on(
        lambda word: F.concat(F.left(word, F.lit(1)), F.right(word, F.lit(1)))
    )
    is_vowel_change = words_match_on(
        lambda word: F.regexp_replace(word, "[aeiouy]", "a")
    )
    length_score = F.when(
        same_ends & ~is_vowel_change, clip(length - 4.5, -3, 3)
    ).otherwise(clip(length - 5, -3, 1))
    rarity = F.log2(common["bearers"] / rare["bearers"]) - TYPO_RARITY * (
        1 - 1 / rare["bearers"]
    )
    return frequency_score + length_score + clip(F.least(2 * rarity, rarity / 2), -8, 2)


def _find_typo_corrections(spellings: DataFrame, contexts: DataFrame) -> DataFrame:
    """Map each ``spelling`` that is a likely typo to its highest-scoring ``corrected`` spelling."""
    rare, common = F.col("rare"), F.col("common")
    pairs = _find_similar_spellings(spellings).select(
        rare["name"].alias("spelling"),
        common["name"].alias("corrected"),
        (
            _typo_evidence(rare, common)
            + F.when(F.col("swapped"), TRANSPOSITION_WEIGHT).otherwise(0)
        ).alias("evidence"),
    )
    pairs = materialize(pairs, "typo-candidates")
    typo_contexts = salted_join(contexts, pairs, ["spelling"], scatter_by=["context"])
    shared_contexts = typo_contexts.join(
        contexts.toDF("corrected", "context", "is_byline"),
        ["corrected", "context", "is_byline"],
    )
    # Names on the same byline are different people, regardless of any other typo evidence.
    context_score = F.when(F.bool_or("is_byline"), float("-inf")).otherwise(
        SHARED_CONTEXT_WEIGHT
    )
    evidence = pairs.union(
        shared_contexts.groupBy("spelling", "corrected").agg(context_score)
    )
    scored_pairs = evidence.groupBy("spelling", "corrected").agg(
        F.sum("evidence").alias("evidence")
    )
    likely_typos = scored_pairs.filter(
        F.col("evidence") >= TYPO_EVIDENCE_THRESHOLD
    ).groupBy("spelling")
    typos = materialize(
        likely_typos.agg(
            F.max(F.struct("evidence", "corrected"))["corrected"].alias("corrected")
        ),
        "typos",
    )
    # Drop corrections whose target is itself a typo, so chains of small edits cannot merge unrelated names.
    return typos.join(
        typos.select(F.col("spelling").alias("corrected")), "corrected", "left_anti"
    )


def _middle_name_variants(name: Column) -> Column:
    """Return variants of a name with its middle names unchanged, abbreviated to initials, and omitted."""
    initials = F.regexp_replace(name, "(?<= )([^ ])[^ ]*(?= )", "$1")
    return F.array(name, initials, F.regexp_replace(name, " .* ", " "))


def _full_first_name_variants(name: Column) -> Column:
    return F.when(name.rlike(r"\A[^ ]{2}"), _middle_name_variants(name))


def _first_initial_variants(name: Column) -> Column:
    return _middle_name_variants(F.regexp_replace(name, r"\A([^ ])[^ ]*(?= )", "$1"))


def _expand_short_forms(
    names: DataFrame, contexts: DataFrame, variants_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace each abbreviated ``person`` with its most complete matching name, if one candidate dominates.

    If any candidates share a title or co-authors with the short form, only those are considered.
    """
    book_counts = names.groupBy(F.col("person").alias("full")).agg(
        F.sum("books").alias("books")
    )
    short_forms = F.array_except(variants_fn(F.col("full")), F.array("full"))
    matches = book_counts.withColumn("person", F.explode(short_forms))
    matches = materialize(
        salted_join(
            matches,
            names.select("person").distinct(),
            ["person"],
            ["full"],
            "left_semi",
        ),
        "fits",
    )
    matches = matches.join(
        matches.select(F.col("person").alias("full")).distinct(), "full", "left_anti"
    )

    context_hashes = contexts.filter(~F.col("is_byline")).drop("is_byline")
    full_name_contexts = salted_join(
        context_hashes.toDF("full", "context"),
        matches,
        ["full"],
        scatter_by=["context"],
    )
    context_matches = full_name_contexts.join(
        context_hashes.toDF("person", "context"), ["person", "context"], "left_semi"
    ).drop("context")
    candidates = matches.withColumn("attested", F.lit(False)).unionByName(
        context_matches.withColumn("attested", F.lit(True))
    )
    dominant_name = F.when(
        F.max("books") >= INITIAL_DOMINANCE * F.sum("books"), F.max_by("full", "books")
    )
    best_matches = (
        candidates.distinct()
        .groupBy("person", "attested")
        .agg(dominant_name.alias("full"))
    )
    expansions = best_matches.groupBy("person").agg(
        F.max_by("full", "attested").alias("full")
    )
    expanded = salted_join(
        names, expansions, ["person"], scatter_by=["name"], how="left"
    )
    return materialize(
        expanded.withColumn("person", F.coalesce("full", "person")).drop("full"),
        "people",
    )


def resolve_author_identities(books: DataFrame) -> DataFrame:
    """Map each ``author_name`` to a canonical ``identity``, using the ``authors`` and ``title`` columns.

    Three matching rules run in order, and ``matched_by`` records the last one a name needed: ``spelling``
    (equal ignoring accents, periods and whitespace), ``typo`` (based on the evidence score) and ``initial``
    (first or middle names abbreviated or omitted). The identity is the author's most frequent unabbreviated
    name, which is labeled ``canonical``. Ambiguous names are not merged.
    """
    books = materialize(books.select("title", "authors"), "bylines")
    contexts = materialize(_build_context_hashes(books), "contexts")
    names = materialize(
        count_books_per_author(books).withColumn("spelling", _normalize_name("name")),
        "names",
    )
    typos = _find_typo_corrections(
        materialize(
            names.groupBy("spelling").agg(F.sum("books").alias("books")), "spellings"
        ),
        contexts,
    )
    corrected = F.coalesce("corrected", "spelling")
    names = names.join(typos, "spelling", "left").withColumns(
        {"corrected": corrected, "person": corrected}
    )
    names = materialize(names, "corrected-names")
    for variants_fn in (_full_first_name_variants, _first_initial_variants):
        names = _expand_short_forms(names, contexts, variants_fn)

    is_typo = F.col("corrected") != F.col("spelling")
    name_priority = F.struct(
        ~is_typo & F.col("spelling").rlike(r"\A[^ ]{2}"), "books", "name", "corrected"
    )
    identities = names.groupBy("person").agg(
        F.max(name_priority).alias("own"), F.count("*").alias("identity_names")
    )
    matched_by = (
        F.when(F.col("name") == F.col("own.name"), "canonical")
        .when(F.col("corrected") != F.col("own.corrected"), "initial")
        .when(is_typo, "typo")
        .otherwise("spelling")
    )
    return salted_join(names, identities, ["person"], scatter_by=["name"]).select(
        F.col("name").alias("author_name"),
        F.col("own.name").alias("identity"),
        matched_by.alias("matched_by"),
        "books",
        "identity_names",
    )


def books_by_author_identity(
    catalog: DataFrame, identities: DataFrame, author: str
) -> DataFrame:
    """Return books by every identity with a name variant containing ``author``, in search result order.

    Matching ignores differences in accents and whitespace.
    """
    matches = identities.filter(
        _normalize_name("author_name").contains(_normalize_name(F.lit(author.strip())))
    )
    names = identities.join(matches.select("identity"), "identity", "left_semi").select(
        "author_name"
    )
    books = materialize(catalog, "catalog")
    book_authors = explode_authors(books.select("item_id", "authors"))
    matched_books = salted_join(
        book_authors, names, ["author_name"], scatter_by=["item_id"], how="left_semi"
    )
    return books.join(matched_books, "item_id", "left_semi").orderBy(
        *search_result_order()
    )
