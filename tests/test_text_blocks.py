"""Tests for the block-partitioned substring join."""

from collections import Counter

from shelfscore.operators import text_blocks
from shelfscore.operators.text_blocks import TextBlocks
from tests.support import assert_same_rows, make_df, collect_rows


def test_frequent_and_short_substrings_span_blocks_without_duplicate_matches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(text_blocks, "ROWS_PER_BLOCK", 10)
    monkeypatch.setattr(text_blocks, "MAX_LOOKUP_KEYS", 0)
    names = [
        None,
        "",
        "a",
        "an",
        "é",
        *(f"anna anna {number}" for number in range(300)),
    ]
    search_terms = [
        "a",
        "an",
        "é",
        "ann",
        "anna",
        "anna 1",
        "anna 29",
        "299",
        "2990",
        "x",
    ]
    names_df = make_df(spark, zip(names), "name string")
    terms_df = make_df(spark, zip(search_terms), "text string")
    blocks = TextBlocks.plan(
        names_df, "name", terms_df, load=len(names) + len(search_terms)
    )
    matches = collect_rows(blocks.join(names_df, "name", terms_df))
    expected = [
        (name, term) for name in names for term in search_terms if name and term in name
    ]
    assert_same_rows([(name, term) for name, term, _ in matches], expected)
    for frequent_term in ("a", "anna"):
        matches_per_block = Counter(
            block for _, term, block in matches if term == frequent_term
        )
        assert max(matches_per_block.values()) < matches_per_block.total() / 2
