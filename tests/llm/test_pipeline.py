"""End-to-end pipeline tests on a corpus with injected cases. The low-quality text and credential are synthetic."""

import corpus_pipeline
from shelfscore.llm.tables import DOCUMENTS, LABELS
from shelfscore.plans.scratch import materialize
from tests.llm.corpus import generate_words, generate_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, write_table


def write_corpus(folder, texts, labels):
    rows = [(doc_id, text, "en", None, len(text or "")) for doc_id, text in texts]
    write_table(DOCUMENTS, rows, DOCUMENTS.path_in(folder))
    write_table(
        LABELS,
        [(doc_id, quality, None) for doc_id, quality in labels],
        LABELS.path_in(folder),
    )
    return str(folder)


def test_each_stage_affects_only_its_target_documents(
    spark, tmp_path, library_tokenizer
):
    texts = {doc_id: generate_text(120, doc_id) for doc_id in range(60)}
    texts |= {
        doc_id: "$$$ ".join(generate_words(50, doc_id)) for doc_id in range(60, 90)
    }
    texts |= {
        100: texts[1],
        101: f"{texts[2]} extra",
        102: f"{generate_text(120, 102)} token=MadeUp12345",
    }
    texts |= {
        103: None,
        104: "",
        105: generate_text(20_000, 105),
        None: generate_text(120, 106),
    }
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 90, 2)] + [
        (103, 1),
        (104, 1),
    ]
    folder = write_corpus(tmp_path, [*texts.items(), (3, texts[3])], labels)

    docs = with_clashing_columns(DOCUMENTS.load(spark, folder))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        cleaning_stages, [range(60, 90), [1, 103], [101], []], strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, folder), name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "secret_scan":
            texts[102] = texts[102].replace("MadeUp12345", "[REDACTED]")
        assert docs.dtypes == input_dtypes
        duplicates = [(3, texts[3])] if name == "quality_classifier" else []
        expected = [
            (doc_id, text, len(text or ""))
            for doc_id, text in [*texts.items(), *duplicates]
        ]
        assert_same_rows(docs.select("doc_id", "text", "n_chars"), expected)

    token_counts = pack(spark, docs, folder).groupBy("doc_id").sum("n_tokens")
    assert dict(collect_rows(token_counts)) == {
        doc_id: len(library_tokenizer.encode(text)) + 1
        for doc_id, text in texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )
