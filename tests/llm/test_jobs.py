"""Test the corpus jobs chained through the CLI. The low-quality text, credential and chat are synthetic."""

import pytest

from shelfscore.llm import jobs
from shelfscore.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from shelfscore.sources.stored import read_table
from shelfscore.sources.versions import VersionedFolder
from tests.llm.corpus import generate_words, generate_text
from tests.support import assert_same_rows, collect_rows, write_table


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job and returns the path of its ``output_table``."""

    def run_job(job, output_table, **options):
        arguments = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert jobs.main([job, *arguments, f"--output={tmp_path}/out"]) == 0
        return f"{tmp_path}/out/{output_table}"

    return run_job


def write_documents(texts, folder):
    return write_table(
        DOCUMENTS,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
        folder,
    )


def test_cleans_later_delivery_with_stored_model_and_index(spark, tmp_path, run):
    texts = {
        doc_id: (
            generate_text(80, doc_id)
            if doc_id < 30
            else "$$$ ".join(generate_words(50, doc_id))
        )
        for doc_id in range(45)
    }
    first_delivery = write_documents(texts, tmp_path / "first")
    labels = write_table(
        LABELS, [(doc_id, int(doc_id < 30), 0) for doc_id in texts], tmp_path / "labels"
    )
    model = run(
        "train-quality-model", "quality_model", documents=first_delivery, labels=labels
    )
    run(
        "drop-exact-duplicates",
        "new_documents",
        documents=first_delivery,
        index=tmp_path / "index",
    )

    new_text = f"{generate_text(120, 101)} token=MadeUp12345"
    later_texts = {
        100: texts[1],
        101: new_text,
        102: f"{new_text} extra",
        103: "$$$ ".join(generate_words(50, 103)),
    }
    docs = run(
        "drop-low-quality",
        "good_documents",
        documents=write_documents(later_texts, tmp_path / "later"),
        model=model,
    )
    docs = run(
        "drop-exact-duplicates",
        "new_documents",
        documents=docs,
        index=tmp_path / "index",
    )
    docs = run("drop-near-duplicates", "distinct_documents", documents=docs)
    docs = run("redact-secrets", "redacted_documents", documents=docs)
    redacted_text = new_text.replace("MadeUp12345", "[REDACTED]")
    assert_same_rows(
        read_table(spark, docs), [(101, redacted_text, "en", "web", len(redacted_text))]
    )


def test_stored_tokens_are_decoded_and_packed(spark, tmp_path, run, library_tokenizer):
    text = generate_text(50, 1)
    tokens = run(
        "encode-documents",
        "tokens",
        documents=write_documents({1: text}, tmp_path / "docs"),
    )
    assert collect_rows(
        read_table(spark, run("decode-documents", "texts", tokens=tokens))
    ) == [(1, text)]
    sequences = read_table(
        spark, run("pack-tokens", "sequences", tokens=tokens, separator_id=50256)
    )
    ids = library_tokenizer.encode(text).ids
    assert collect_rows(sequences.select("ids")) == [
        (ids + [50256] * (512 - len(ids)),)
    ]


def test_pages_round_trip_through_warc(spark, tmp_path, run):
    pages = write_table(
        PAGES, [(1, "http://example.com/", "<p>é</p>")], tmp_path / "pages"
    )
    inventory = read_table(spark, run("write-warc", "inventory", pages=pages))
    assert collect_rows(inventory.select("page_id", "status")) == [(1, "ok")]
    archives = VersionedFolder(spark, f"{tmp_path}/out/warc").current().path
    records = read_table(spark, run("read-warc", "records", archives=archives))
    assert collect_rows(records.select("payload")) == [("<p>é</p>".encode(),)]


def test_license_chat_and_neighbour_reports(spark, tmp_path, run):
    output_path = run(
        "scan-licenses",
        "licenses",
        documents=write_documents({1: "MIT License"}, tmp_path / "docs"),
    )
    assert collect_rows(read_table(spark, output_path).select("phrases.label")) == [
        (["mit"],)
    ]
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello")]
    output_path = run(
        "format-chats",
        "chats",
        conversations=write_table(CONVERSATIONS, turns, tmp_path / "turns"),
    )
    assert collect_rows(
        read_table(spark, output_path).select("conv_id", "n_turns")
    ) == [(2, 2)]
    vectors = write_table(
        EMBEDDINGS, [(1, [1.0]), (2, [2.0]), (3, [5.0])], tmp_path / "vectors"
    )
    output_path = run(
        "nearest-neighbours", "neighbours", vectors=vectors, queries=vectors, k=1
    )
    assert_same_rows(
        read_table(spark, output_path), [(1, 1, 2, 1.0), (2, 1, 1, 1.0), (3, 1, 2, 3.0)]
    )
