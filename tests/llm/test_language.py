"""Test PPM code lengths against a reference coder, and language prediction accuracy on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelane.llm import language, queries
from farelane.llm.ppm import ContextTree, extract_byte_ngrams
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
)
from tests.support import values

ALPHABETS = {"aa": "abcdefghijklm", "bb": "nopqrstuvwxyzé"}
LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def grams_of(text, order):
    return extract_byte_ngrams(
        np.frombuffer(text, np.uint8), np.array([0, len(text)]), order
    )


def build_context_tree(text, order):
    return ContextTree(*np.unique(grams_of(text, order), return_counts=True), order)


def reference_ppm_bits(train_text, text, order):
    context_counts = defaultdict(Counter)
    train_text, text = b" " * order + train_text, b" " * order + text
    for pos in range(order, len(train_text)):
        for depth in range(order + 1):
            context_counts[train_text[pos - depth : pos]][train_text[pos]] += 1
    for pos in range(order, len(text)):
        probability, excluded = 1.0, set()
        for counts in filter(
            None,
            (context_counts[text[pos - depth : pos]] for depth in range(order, -1, -1)),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            probability *= counts.get(text[pos], len(counts)) / total
            if text[pos] in counts:
                break
            excluded |= set(counts)
        else:
            probability /= 256 - len(excluded)
        yield -math.log2(probability)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_random_text(200, doc_id, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(list(ALPHABETS) * 10)
    ]
    rows += [
        (None, None, "aa"),
        (50, "", "cc"),
        (51, generate_random_text(50, 1, "ωψχ"), None),
        rows[0],
    ]
    return language.fit_languages(documents(spark, rows, LABELLED_DOCS_SCHEMA))


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_ppm(order):
    train_text = generate_random_text(400, 1, "abcde").encode()
    text = generate_random_text(80, 2, "abcdefé").encode()
    actual = build_context_tree(train_text, order).code_lengths(grams_of(text, order))
    assert actual == pytest.approx(list(reference_ppm_bits(train_text, text, order)))


@pytest.mark.parametrize("context", [b"abc", b"zza", b"zzz"])
def test_next_byte_probabilities_sum_to_one(context):
    bits = build_context_tree(
        generate_random_text(400, 1, "abcde").encode(), 3
    ).code_lengths(int.from_bytes(context) << 8 | np.arange(256))
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_docs):
    predictions = (
        queries.predicted_languages(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[sample_docs.index]
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.index
    ]
    assert (predictions.lang_pred == sample_docs.lang)[
        predictions.held_out
    ].mean() >= 0.99
    assert predictions.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, sample_docs, tmp_path):
    docs = sample_docs.head(100).reset_index()
    docs.loc[
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id], "lang"
    ] = "secret"
    docs.to_parquet(tmp_path / "documents.parquet")
    assert "secret" not in {
        row.lang_pred
        for row in queries.predicted_languages(spark, str(tmp_path)).collect()
    }


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert list(model.trees) == ["aa", "bb"]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "nop qrs"), (3, "one")]
    predictions = language.identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert {row[:3] for row in predictions if row.lang_pred == "und"} == {
        (doc_id, "und", 0) for doc_id in (0, 1, 2, 6)
    }
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (None, 11)
    } == {None: "bb", 11: "aa"}


def test_prediction_uses_full_text(spark, model):
    mixed_text = (
        generate_random_text(2000, 1, ALPHABETS["aa"])
        + " "
        + generate_random_text(6000, 2, ALPHABETS["bb"])
    )
    assert (
        language.identify_languages(documents(spark, [(1, mixed_text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_ties_are_broken_alphabetically(spark):
    docs = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], LABELLED_DOCS_SCHEMA
    )
    predictions = language.identify_languages(docs, language.fit_languages(docs))
    assert {row[1:3] for row in predictions.collect()} == {("aa", 0.5)}


def test_filter_drops_unknown_scripts_and_unwanted_languages(spark, model):
    texts = [
        generate_random_text(30, 1, ALPHABETS["aa"]),
        generate_random_text(30, 2, ALPHABETS["bb"]),
        generate_random_text(30, 3, "ωψχ"),
        "123",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    assert {
        row.doc_id for row in language.filter_by_language(docs, model).collect()
    } == {0, 1}
    filtered_df = language.filter_by_language(docs, model, ["bb"])
    assert filtered_df.columns == docs.columns and values(filtered_df) == [
        (1, texts[1], *["extra"] * len(CLASHING_NAMES))
    ]


def test_untrained_model_marks_all_texts_undetermined(no_docs, odd_docs):
    untrained_model = language.fit_languages(no_docs)
    assert {
        row[1:]
        for row in language.identify_languages(odd_docs, untrained_model).collect()
    } == {("und", 0, 0)}
    assert values(language.identify_languages(no_docs, untrained_model)) == []
