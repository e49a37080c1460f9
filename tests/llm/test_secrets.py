"""Tests for secret scanning against a Python regex reference. All credentials are fake test data."""

import hashlib
import random
import re
from itertools import product

from shelfscore.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SECRET,
    redact_secrets,
    scan_secrets,
)
from shelfscore.llm.queries import secret_report
from shelfscore.llm.tables import DOCUMENTS
from tests.llm.corpus import make_documents_df
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    write_table,
)

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_OPAQUE_SECRET = "MadeUp0/" * 5
STANDALONE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def random_texts(count):
    rng = random.Random(count)
    fragments = [*"=: \"'\né😀\N{KELVIN SIGN}", "\n\n", "\n[prod]\n", "x" * 15]
    fragments += [
        "ToKen",
        "token=",
        "api_key: ",
        "AKIA",
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:12],
    ]
    fragments += [
        f" {FAKE_OPAQUE_SECRET} ",
        " user=ann ",
        " pwd=hunter#2 ",
        " host: db.example.com ",
        " ftp://bob:pw@example.org ",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def brute_force_secret_spans(text, max_distance):
    scope_ends = [
        match.end() for match in re.finditer(r"\n(?=[ \t\r]*\n|\[prod\]\n)", text)
    ]
    candidates = [
        (
            *match.span(1),
            pattern_index,
            sum(end <= match.end() for end in scope_ends),
            match.start(),
        )
        for pattern_index, pattern in enumerate(CREDENTIAL_PATTERNS)
        for match in re.finditer(f"(?:{pattern.lead})({pattern.value})", text, re.ASCII)
        if len(match[1]) >= pattern.min_length
    ]
    spans = []
    for start, end, pattern_index, scope, match_start in sorted(
        candidates, key=lambda candidate: (candidate[0], candidate[2])
    ):
        pattern = CREDENTIAL_PATTERNS[pattern_index]
        linked = any(
            scope == other_scope
            and (pattern.role == SECRET)
            != (CREDENTIAL_PATTERNS[other_index].role == SECRET)
            and 0 <= max(start - other_end, other_start - end) <= max_distance
            for other_start, other_end, other_index, other_scope, _ in candidates
        )
        if linked or pattern.strong:
            spans.append(
                {
                    "start": start,
                    "end": end,
                    "match_start": match_start,
                    "kind": pattern.kind,
                    "linked": linked,
                }
            )
    return spans


def test_report_counts_and_hashes_standalone_matches(spark, tmp_path):
    texts = [
        f"token={FAKE_HEX_SECRET} user=a",
        None,
        "",
        "token=token: abcdefg",
        *random_texts(500),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                STANDALONE_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(pattern_index == target_index for _, pattern_index, _ in spans)
            for target_index in range(3)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(
                    ",".join(span for *_, span in spans).encode()
                ).hexdigest(),
            )
        )
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    write_table(DOCUMENTS, rows, DOCUMENTS.path_in(tmp_path))
    report = secret_report(spark, str(tmp_path))
    assert_same_rows(report.drop("spans", "value_spans"), expected)
    example = report.filter("doc_id = 0").select("spans", "value_spans")
    assert collect_rows(example) == [
        ("assign:0:38,hex:6:38,login:39:45", "assign:6:38,hex:6:38,login:44:45")
    ]


def test_interval_join_matches_brute_force(spark):
    rows = [
        (doc_id % 400 or None, text) for doc_id, text in enumerate(random_texts(600))
    ]
    rows += rows[:20]
    actual = scan_secrets(make_documents_df(spark, rows), reach=20)
    assert_same_rows(
        actual.drop("row_key"),
        [(doc_id, brute_force_secret_spans(text, 20)) for doc_id, text in rows],
    )


def test_prefilter_does_not_drop_isolated_secrets(spark):
    names = (
        "PASSWORD",
        "passwd",
        "Secret",
        "token",
        "apikey",
        "api_key",
        "pwd",
        "passphrase",
        "x-key",
        "credentials",
    )
    assignments = product(
        names, ["", "'", '"'], ["", " ", "  ", " " * 300], ":=", ["made-up"]
    )
    secrets = [
        *map("".join, assignments),
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET[:24],
        FAKE_OPAQUE_SECRET[:32],
    ]
    rows = list(
        enumerate(
            f"{prefix}{secret} user=ann"
            for prefix, secret in product(["", "x", "😀", "\n"], secrets)
        )
    )
    expected = [(doc_id, brute_force_secret_spans(text, 200)) for doc_id, text in rows]
    assert all(spans for _, spans in expected)
    assert_same_rows(
        scan_secrets(make_documents_df(spark, rows)).drop("row_key"), expected
    )


def test_redacts_weak_candidates_only_near_complementary_match(spark, as_if_large):
    clean_texts = [
        None,
        "",
        FAKE_OPAQUE_SECRET,
        "user = ann",
        "user=ann host=example.com",
        f"user=ann\n\n{FAKE_OPAQUE_SECRET}",
    ]
    clean_texts += [
        f"user=ann {'far ' * 60}{FAKE_OPAQUE_SECRET}",
        f"user=ann\n[other]\n{FAKE_OPAQUE_SECRET}",
    ]
    expected_by_text = {
        f"{FAKE_ACCESS_KEY}\n{FAKE_OPAQUE_SECRET}": "#\n#",
        "😀 postgres://ann:s3cr3t@db.example.com/shop é": "😀 postgres://#:#@# é",
        f'\ufefftoken = "{FAKE_HEX_SECRET}-{FAKE_HEX_SECRET}"\ufeff{FAKE_HEX_SECRET}\ufeff': '\ufefftoken = "#"\ufeff#\ufeff',
        FAKE_HEX_SECRET + FAKE_ACCESS_KEY: "#",
        f"é {FAKE_HEX_SECRET} " * 50_000: "é # " * 50_000,
    }
    rows = [
        (None, text) for text in [*clean_texts, *expected_by_text, *expected_by_text]
    ]
    redacted = redact_secrets(make_documents_df(spark, rows), placeholder="#")
    assert_same_rows(
        redacted,
        make_documents_df(
            spark, [(None, expected_by_text.get(text, text)) for _, text in rows]
        ),
    )
    assert "Python" not in get_physical_plan(
        redacted
    ) and "InArrow" not in get_physical_plan(redacted)


def test_redacts_keys_of_any_length_near_complementary_match(spark):
    # The keys and endpoint are fake test data.
    keys = [(FAKE_OPAQUE_SECRET * 5000)[:length] for length in (128, 129, 160, 200_000)]
    expected_by_text = {key: key for key in keys}
    for key in keys:
        expected_by_text[f"{FAKE_ACCESS_KEY}\n{key}"] = "#\n#"
        expected_by_text[f"Authorization: Bearer {key}== https://api.example.com"] = (
            "Authorization: Bearer # https://#"
        )
    redacted = redact_secrets(
        make_documents_df(spark, list(enumerate(expected_by_text))), placeholder="#"
    )
    assert_same_rows(
        redacted, make_documents_df(spark, list(enumerate(expected_by_text.values())))
    )


def test_redaction_updates_length_and_leaves_no_secrets(spark):
    rows = [
        (1, f"password={FAKE_HEX_SECRET} ssh://ann:pw@example.org", 99),
        (2, "fine", 99),
    ]
    redacted = redact_secrets(
        make_df(spark, rows, "doc_id int, text string, n_chars bigint"),
        length_column="n_chars",
    )
    assert_same_rows(
        redacted,
        [
            (1, "password=[REDACTED] ssh://[REDACTED]:[REDACTED]@[REDACTED]", 58),
            (2, "fine", 99),
        ],
    )
    assert collect_rows(scan_secrets(redacted).select("spans")) == [([],), ([],)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(redact_secrets(make_documents_df(spark, []))) == []
