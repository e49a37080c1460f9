"""Tests for fuzzy name matching, co-author groups and identity resolution. All names are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise
from string import ascii_lowercase
from unittest import mock

import pytest

from shelfscore.operators import edit_distance
from shelfscore.operators.authors import coauthor_groups
from shelfscore.operators.edit_distance import (
    find_closest_names,
    find_single_edit_pairs,
    join_within_two_edits,
)
from shelfscore.operators.identities import (
    books_by_author_identity,
    resolve_author_identities,
)
from shelfscore.plans.partitioning import ROWS_PER_TASK_SETTING
from tests.support import (
    CATALOG_SCHEMA,
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
)

ALPHABET = "abé 📚"


def _edit_distance(left, right):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    previous[column + 1] + 1,
                    current[-1] + 1,
                    previous[column] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def _is_near_match(left, right, max_edits):
    lower_bound = max(
        (Counter(left) - Counter(right)).total(),
        (Counter(right) - Counter(left)).total(),
    )
    return lower_bound <= max_edits and 0 < _edit_distance(left, right) <= max_edits


def _add_typos(rng, text, edits):
    for _ in range(edits):
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def _names_and_variants(seed):
    rng = random.Random(seed)
    names = sorted(
        {
            "".join(rng.choices(ALPHABET, k=length))
            for length in [*range(1, 20), 63, 64, 65, 66, 100]
        }
    )
    return names, {
        _add_typos(rng, name, edits) for name in names for edits in (1, 2, 2, 2, 3) * 4
    } - {""}


def test_single_edit_pairs_match_brute_force(spark):
    names, variants = _names_and_variants(1)
    book_counts = [(name, len(name)) for name in sorted({*names, *variants})]
    expected = [
        (a, b, books_a, books_b)
        for (a, books_a), (b, books_b) in combinations(book_counts, 2)
        if _is_near_match(a, b, 1)
    ]
    assert_same_rows(
        find_single_edit_pairs(
            make_df(spark, book_counts, "name string, books bigint")
        ),
        expected,
    )


def test_two_edit_pairs_match_brute_force(spark):
    names, texts = _names_and_variants(2)
    expected = [
        (text, name, _edit_distance(text, name))
        for text in texts
        for name in names
        if _is_near_match(text, name, 2)
    ]
    matches_df = join_within_two_edits(
        make_df(spark, zip(texts), "text string"),
        make_df(spark, zip(names), "name string"),
    )
    assert_same_rows(matches_df, expected)


def test_closest_names_match_brute_force_with_ties(spark):
    rng = random.Random(4)
    variants = sorted(_names_and_variants(4)[1])
    names = [(name, rng.randint(1, 2)) for name in variants[::2]]
    expected = []
    for text in variants[1::2]:
        if candidates := [
            (_edit_distance(text, name), -books, name)
            for name, books in names
            if _is_near_match(text, name, 2)
        ]:
            expected.append((text, min(candidates)[2], min(candidates)[0]))
    texts_df = make_df(spark, zip(variants[1::2]), "text string")
    assert_same_rows(
        find_closest_names(
            texts_df, make_df(spark, names, "name string, books bigint")
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("rows_per_task", "listed_heads"), [(500_000, 1000), (800, 1000), (800, 2)]
)
def test_closest_names_match_brute_force_with_hot_keys_and_skewed_prefixes(
    spark, as_if_large, monkeypatch, rows_per_task, listed_heads
):
    monkeypatch.setattr(edit_distance, "MAX_HOT_KEYS", listed_heads)
    rng = random.Random(5)
    prefixes = rng.choices(["", "", "ann ", "anna maria "], k=400)
    strings = sorted(
        {
            prefix + "".join(rng.choices("abcdé𝒶", k=rng.randint(0, 7)))
            for prefix in prefixes
        }
    )
    names = [(name, rng.randint(1, 2)) for name in strings[::2]] + [("xyz1", 1)]
    # These texts make "xyz" a hot key, and it is the only join key they share with their matching name.
    texts = strings[1::2] + ["xyz", *(f"{letter}xyz" for letter in "ghijklmnopqrstuvw")]
    expected = []
    for text in texts:
        if candidates := [
            (_edit_distance(text, name), -books, name)
            for name, books in names
            if _is_near_match(text, name, 2)
        ]:
            expected.append((text, min(candidates)[2], min(candidates)[0]))
    texts_df = make_df(spark, zip([*texts, texts[-1], None]), "text string")
    names_df = make_df(
        spark, [*names, names[-1], (None, 9)], "name string, books bigint"
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        assert_same_rows(find_closest_names(texts_df, names_df), expected)


def test_two_character_strings_avoid_cartesian_product(spark):
    strings = [
        chr(0x4E00 + code // 3000) + chr(0x4E00 + code % 3000)
        for code in range(0, 8_000_000, 199)
    ]
    texts_df = make_df(spark, zip(strings[::2]), "text string")
    names_df = make_df(
        spark, [(name, 1) for name in strings[1::2]], "name string, books bigint"
    )
    with mock.patch.object(
        edit_distance, "_with_edits", wraps=edit_distance._with_edits
    ) as with_edits_spy:
        assert (
            find_closest_names(texts_df, names_df).count() == texts_df.count() > 20_000
        )
    assert with_edits_spy.call_args.args[0].count() <= 5 * texts_df.count()


def test_long_strings_are_compared_without_truncation(spark):
    name = "".join(random.Random(3).choices(ALPHABET, k=50_000))
    texts = {
        f"{name[:-1]}x": 1,
        f"x{name[:-9]}{name[-8:]}": 2,
        f"x{name[1:9]}x{name[10:-1]}x": None,
    }
    matches_df = join_within_two_edits(
        make_df(spark, zip(texts), "text string"),
        make_df(spark, [(name,)], "name string"),
    )
    assert dict(collect_rows(matches_df.select("text", "edits"))) == {
        text: edits for text, edits in texts.items() if edits
    }


def test_coauthor_groups_handle_long_chains_and_hubs(spark, as_if_large):
    chain = [
        f"chain {number}" for number in random.Random(1).sample(range(100, 300), 200)
    ]
    spokes = [f"fan {number}" for number in range(100, 200)]
    bylines = [
        *map(", ".join, pairwise(chain)),
        *(f"Hub,{spoke}" for spoke in spokes),
        "solo, SOLO",
        " , ",
        None,
    ]
    expected = [(name, "chain 100", 200) for name in chain] + [
        (name, "fan 100", 101) for name in [*spokes, "hub"]
    ]
    assert_same_rows(
        coauthor_groups(make_df(spark, zip(bylines), "authors string")),
        [*expected, ("solo", "solo", 1)],
    )


# Name variant -> (book count, expected identity, expected match rule).
IDENTITIES = {
    "inés garcía": (8, "inés garcía", "canonical"),
    "ines  garcia": (1, "inés garcía", "spelling"),
    "ine\u0301s garci\u0301a": (1, "inés garcía", "spelling"),
    "inés garcíla": (1, "inés garcía", "typo"),
    "i. garcía": (20, "inés garcía", "initial"),
    "inés garcílas": (1, "inés garcílas", "canonical"),
    "john alder": (4, "john alder", "canonical"),
    "joan alder": (3, "joan alder", "canonical"),
    "j. alder": (1, "j. alder", "canonical"),
    "mary k. johnson": (9, "mary k. johnson", "canonical"),
    "mary t. johnson": (1, "mary t. johnson", "canonical"),
    "li wei": (9, "li wei", "canonical"),
    "lu wei": (1, "lu wei", "canonical"),
}


def test_identities_merge_variants_but_not_different_people(spark):
    bylines = [name for name, (books, *_) in IDENTITIES.items() for _ in range(books)]
    catalog_df = make_df(
        spark,
        [(str(n), 4.0, 1, None, name, 2000) for n, name in enumerate(bylines)],
        CATALOG_SCHEMA,
    )
    identities_df = resolve_author_identities(catalog_df)
    resolved = collect_rows(
        identities_df.select("author_name", "books", "identity", "matched_by")
    )
    assert {name: tuple(rest) for name, *rest in resolved} == IDENTITIES

    matches_df = books_by_author_identity(
        catalog_df, identities_df, " INES GARCIA"
    ).select("authors")
    assert_same_rows(
        matches_df,
        [(name,) for name in bylines if IDENTITIES[name][1] == "inés garcía"],
    )


def _resolve_name_groups(spark, books):
    """Return the sets of names that resolve to the same identity, given (title, authors) tuples."""
    names_by_identity = {}
    identities_df = resolve_author_identities(
        make_df(spark, books, "title string, authors string")
    )
    for name, identity in collect_rows(identities_df.select("author_name", "identity")):
        names_by_identity.setdefault(identity, set()).add(name)
    return list(names_by_identity.values())


def test_merges_initials_and_transpositions_but_not_distinct_names(spark):
    name_groups = [
        {"mark smith": 1},
        {"mary smith": 1},
        {"anna andersen": 1},
        {"anna anderson": 2},
        {"daniel rowe": 2},
        {"daniela rowe": 1},
        {"ida wentworth": 1, "ida wentwrth": 1},
        {"joan alder": 5},
        {"john alder": 20},
        {
            "j. r. tolkien": 2,
            "j.r. tolkien": 1,
            "john r. tolkien": 1,
            "john ronald tolkien": 3,
        },
        {"mary johnson": 30, "mary k. johnson": 2, "m. johnson": 1},
        {"p holloway": 1, "p.holloway": 1, "petre holloway": 1, "peter holloway": 1},
    ]
    books = [
        (None, name)
        for names in name_groups
        for name, count in names.items()
        for _ in range(count)
    ]
    assert sorted(map(sorted, _resolve_name_groups(spark, books))) == sorted(
        map(sorted, name_groups)
    )


def test_titles_and_coauthors_disambiguate_names(spark):
    books = [
        ("Rivers", "Li Wei"),
        ("Hills", "Li Wei"),
        ("rivers", "Li Wej"),
        ("Lakes", "Lu Wei"),
    ]
    books += [
        ("Salt", "John Alder, Bo Lin"),
        ("Sugar", "Jane Alder"),
        ("Pepper", "Bo Lin, J. Alder"),
    ]
    books += [
        ("Twins", "Christina Rowe, Christine Rowe"),
        *[("Twins", "Christine Rowe")] * 30,
    ]
    merged_groups = [
        names for names in _resolve_name_groups(spark, books) if len(names) > 1
    ]
    assert sorted(map(sorted, merged_groups)) == [
        ["j. alder", "john alder"],
        ["li wei", "li wej"],
    ]


@pytest.mark.parametrize("size", [1000, 20_000])
def test_precision_and_recall_on_generated_names(spark, size):
    rng = random.Random(size)

    def generate_words(count):
        syllables = [
            consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"
        ]
        return [
            "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)
        ]

    def add_typo(name):
        pos = rng.choice(
            [i for i in range(len(name) - 1) if " " not in name[i : i + 2]]
        )
        typos = (
            name[pos + 1] + name[pos],
            name[pos + 1],
            rng.choice(ascii_lowercase) + name[pos + 1],
        )
        return name[:pos] + rng.choice(typos) + name[pos + 2 :]

    given_names = generate_words(200)
    family_names = generate_words(3000)
    person_by_name = {
        name: name
        for name in (
            f"{rng.choice(given_names)} {rng.choice(family_names)}" for _ in range(size)
        )
    }
    books = []
    for person in list(person_by_name):
        for _ in range(rng.choice([1, 1, 2, 5, 20])):
            name = add_typo(person) if rng.random() < 0.03 else person
            person_by_name.setdefault(name, person)
            books.append((None, name))

    merged_pairs = [
        pair
        for names in _resolve_name_groups(spark, books)
        for pair in combinations(names, 2)
    ]
    true_positives = sum(
        person_by_name[left] == person_by_name[right] for left, right in merged_pairs
    )
    names_per_person = Counter(person_by_name[name] for _, name in set(books))
    assert true_positives >= 0.98 * len(merged_pairs)
    assert true_positives >= 0.8 * sum(
        count * (count - 1) // 2 for count in names_per_person.values()
    )
