"""Test license scanning against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from shelfscore.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from shelfscore.llm.licenses import scan_licenses
from shelfscore.llm.queries import license_report
from shelfscore.llm.tables import DOCUMENTS
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows, write_table


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_license_matches(text, templates, percent, block_words):
    words = tokenize(text)
    phrases = [
        {"word": start, "label": label}
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if b" ".join(words[start : start + phrase.count(" ") + 1]) == phrase.encode()
    ]
    text_bigrams = list(zip(words, words[1:]))
    template_bigrams = [
        set(zip(tokenize(template), tokenize(template)[1:]))
        for _, template in templates
    ]
    matches = sorted(
        (start, templates[template_id][0], template_id, len(common) / len(bigrams))
        for start in range(0, len(words), block_words // 2)
        for template_id, bigrams in enumerate(template_bigrams)
        if 100
        * len(common := bigrams.intersection(text_bigrams[start : start + block_words]))
        >= percent * len(bigrams)
    )
    return (
        len(words),
        phrases,
        [
            dict(zip(("word", "label", "template", "containment"), match))
            for match in matches
        ],
    )


@pytest.mark.parametrize("percent", [35, 60, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(percent)
    vocabulary = "cc by mit license a b c d".split()

    def sample_text(min_words, max_words):
        return " ".join(
            rng.choices(
                vocabulary, weights=range(1, 9), k=rng.randint(min_words, max_words)
            )
        )

    templates = [(f"label-{i % 7}", sample_text(2, 12)) for i in range(20)]
    rows = [(doc_id, sample_text(0, 90)) for doc_id in range(120)]
    expected = [
        (doc_id, *brute_force_license_matches(text, templates, percent, 24))
        for doc_id, text in rows
    ]
    assert any(matches for *_, matches in expected)
    actual = scan_licenses(
        make_documents_df(spark, rows),
        templates,
        containment_percent=percent,
        block_words=24,
    )
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows_and_edited_notice_at_end_of_long_text(spark):
    notice = max((text for label, text in LICENSE_TEMPLATES if label == "mit"), key=len)
    edited_notice = (
        notice.replace("person", "individual").replace(", ", ",\n * ").upper()
    )
    rows = [(1, None), (2, ""), (None, "cc"), (3, "by cc BY"), (3, "by cc BY")]
    rows += [(4, f"{generate_text(100_000, 1)} {edited_notice}")]
    expected = [
        (doc_id, *brute_force_license_matches(text, LICENSE_TEMPLATES, 80, 256))
        for doc_id, text in rows
    ]
    assert {match["label"] for match in expected[-1][-1]} == {"mit"}
    assert_same_rows(scan_licenses(make_documents_df(spark, rows)), expected)
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_license_report_summarizes_each_document(spark, tmp_path):
    texts = [
        "See: Apache_License; CC BY-NC 4.0, and the apache  license",
        "émit license, ＭIT license",
        None,
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    write_table(DOCUMENTS, rows, DOCUMENTS.path_in(tmp_path))
    assert sorted(collect_rows(license_report(spark, str(tmp_path)))) == [
        (0, 12, 3, 1, 10, "apache,cc-by", "apache,cc-by,cc-by-nc", 1.0),
        (1, 4, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_rejects_template_too_long_for_block_size(spark):
    with pytest.raises(ValueError, match="half of block_words"):
        scan_licenses(make_documents_df(spark, []), [("long", generate_text(200, 1))])
