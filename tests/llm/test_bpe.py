"""Test BPE token IDs against the ``tokenizers`` library and a naive pair-merging implementation."""

import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from farelane.llm import bpe, queries
from farelane.llm.arrays import lengths_to_offsets
from farelane.llm.merges import MergeTable
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, values

FRAGMENTS = [
    *"ab 'stdmrelv\n\t\r\x0b\x1c\x85\xa0é1２½İΣς中😀!?-_\x00\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "'s",
        "'ll",
        "'RE",
        "  ",
        " the",
        "aaaa",
    ),
]


def apply_bpe_merges(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), position)
        for position, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, position = min(candidates)
        tokens[position : position + 2] = [tokens[position] + tokens[position + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("word_count", [5, 300], ids=["alone", "in step"])
def test_merge_table_matches_reference_bpe(seed, word_count):
    rng = random.Random(seed)
    vocabulary = list("abc")
    merges = []
    while len(merges) < 30:
        pair = rng.choice(vocabulary[:12]), rng.choice(vocabulary)
        if "".join(pair) not in vocabulary:
            merges.append(pair)
            vocabulary.append("".join(pair))
    table = MergeTable("abc", merges)
    words = [
        "".join(rng.choices(vocabulary, k=rng.randint(1, 6))) for _ in range(word_count)
    ]
    symbols = np.array(["abc".index(letter) for letter in "".join(words)])
    tokens, offsets = table.encode(
        symbols, lengths_to_offsets(np.array(list(map(len, words))))
    )
    actual = [
        [table.names[token] for token in tokens[start:end]]
        for start, end in pairwise(offsets)
    ]
    assert actual == [apply_bpe_merges(word, merges) for word in words]


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY])
def test_edge_case_token_ids_match_reference_tokenizer(library_tokenizer, name):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += [
        "".join(map(chr, rng.sample(code_points, 20)))
        for code_points in (range(0x300), range(0xD800)) * 200
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        encoding.ids
        for encoding in library_tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert queries.load_tokenizer(name).encode(pa.array(texts)).to_pylist() == expected


def test_sample_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_docs, library_tokenizer
):
    reference = library_tokenizer(queries.BYTE_VOCABULARY)
    expected = []
    for doc_id, text in sample_docs.text.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(values(queries.token_round_trip(spark, sample_dir)), expected)


def test_decoding_restores_every_row(spark, no_docs):
    tokenizer = queries.load_tokenizer(queries.BYTE_VOCABULARY)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    decoded = bpe.decode(bpe.encode(documents(spark, rows), tokenizer), tokenizer)
    assert_same_rows(values(decoded), [(doc_id, text or "") for doc_id, text in rows])
    assert values(bpe.round_trip(no_docs, tokenizer)) == []


def test_decoding_handles_invalid_ids_and_malformed_utf8(spark, library_tokenizer):
    tokenizer = queries.load_tokenizer(queries.BYTE_VOCABULARY)
    reference = library_tokenizer(queries.BYTE_VOCABULARY)
    truncated_ids = reference.encode("a😀", add_special_tokens=False).ids[:-1]
    rows = [
        (1, None),
        (2, [None, -1, 10**9, reference.token_to_id("a")]),
        (3, truncated_ids),
    ]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), tokenizer
    )
    assert sorted(values(decoded)) == [
        (1, ""),
        (2, "a"),
        (3, reference.decode(truncated_ids)),
    ]
    invalid_utf8_docs = spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    assert (
        bpe.round_trip(invalid_utf8_docs, tokenizer).first().decoded
        == "a\N{REPLACEMENT CHARACTER}"
    )


def test_rejects_unsupported_tokenizer(library_tokenizer, tmp_path):
    spec = json.loads(library_tokenizer(queries.BYTE_VOCABULARY).to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        bpe.Tokenizer(tmp_path / "other.json")
