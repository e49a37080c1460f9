"""Test the token automaton against naive BPE merging, and the tokenizer against the ``tokenizers`` library."""

import hashlib
import os
import random
from itertools import product

import pyarrow as pa
import pytest

from shelfscore.llm.batches import RaggedArray
from shelfscore.llm.bpe import (
    ByteLevelBpe,
    count_tokens,
    decode_documents,
    encode_documents,
)
from shelfscore.llm.bpe_automaton import TokenAutomaton
from shelfscore.llm.queries import token_round_trip
from shelfscore.llm.tables import DOCUMENTS
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, data_folder, make_df, collect_rows


def apply_merges(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


def encode_with_library(library_tokenizer, texts):
    encodings = library_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    labels = [bytes([byte]) for byte in range(256)]
    tokens = list(b"ab")
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            tokens, weights=[len(labels[token]) ** -2 for token in tokens], k=2
        )
        if labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            tokens.append(len(labels))
            labels.append(labels[left] + labels[right])
    automaton = TokenAutomaton(labels, merges)

    words = [
        bytes(rng.choices(b"ab", k=rng.choice([1, 2, 5, 12, 200]))) for _ in range(100)
    ]
    encoded = automaton.encode(RaggedArray.of_bytes(pa.array(words)))
    assert [ids.tolist() for ids in encoded] == [
        apply_merges(word, merges) for word in words
    ]
    reachable_tokens = [
        token for token in tokens if apply_merges(labels[token], merges) == [token]
    ]
    for pair in map(list, product(reachable_tokens, repeat=2)):
        assert automaton.accepts(pair) == (
            apply_merges(labels[pair[0]] + labels[pair[1]], merges) == pair
        )


def test_encoding_matches_library_on_edge_cases(tokenizer, library_tokenizer):
    rng = random.Random(0)
    pieces = [
        *"abest' \n\t\xa0\x1c\x85\u3000\0é中1²!-😀\u0301",
        "  ",
        "'s",
        "'re",
        "ll",
        "the",
        "<|",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(20_000)]
    texts += [
        "-" * 30_001,
        "a" * 50_000,
        " " * 999,
        "中文" * 4000,
        "<|endof",
        "text|>",
        "it'",
        "s",
    ]
    texts += [
        f"a{chr(code)}1{chr(code)}!"
        for code in range(1, 0x110000, 23)
        if not 0xD800 <= code < 0xE000
    ]
    encoded = tokenizer.encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == encode_with_library(
        library_tokenizer, texts
    )
    assert tokenizer.decode(encoded) == texts


def test_edge_case_rows_round_trip(spark, tokenizer, library_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a<|endoftext|> b"),
        (3, "é"),
        (3, "é"),
        (4, generate_text(400_000, 1)),
    ]
    doc_ids, texts = zip(*rows)
    expected = encode_with_library(library_tokenizer, texts)
    encoded = encode_documents(make_documents_df(spark, rows), tokenizer)
    assert_same_rows(encoded, zip(doc_ids, expected))
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), tokenizer),
        zip(doc_ids, map(len, expected)),
    )
    assert_same_rows(
        decode_documents(encoded, tokenizer),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert (
        collect_rows(
            decode_documents(
                encode_documents(make_documents_df(spark, []), tokenizer), tokenizer
            )
        )
        == []
    )


def test_decoding_matches_library_on_arbitrary_ids(spark, tokenizer, library_tokenizer):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choices([*range(400), 50_256, 60_000], k=9))
        for doc_id in range(300)
    ]
    expected = [
        (doc_id, library_tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in rows
    ]
    encoded = make_df(
        spark,
        [*rows, (-1, None), (-2, [None, -5, 64])],
        "doc_id bigint, ids array<int>",
    )
    assert_same_rows(
        decode_documents(encoded, tokenizer), [*expected, (-1, ""), (-2, "a")]
    )


def test_round_trip_digests_match_on_generated_documents(spark, library_tokenizer):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    folder = data_folder("sf0.01")
    doc_ids, texts = zip(
        *collect_rows(DOCUMENTS.load(spark, folder).select("doc_id", "text"))
    )
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in zip(
            doc_ids, texts, encode_with_library(library_tokenizer, texts)
        )
    ]
    assert_same_rows(token_round_trip(spark, folder), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
