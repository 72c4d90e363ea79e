"""Test the corpus pipeline end to end against a single-machine reference implementation."""

import numpy as np
import pandas as pd

import corpus_pipeline
from farelane.llm import queries
from farelane.llm.frames import store
from tests.llm.corpora import (
    documents,
    fold_case,
    reference_fingerprint,
    reference_passage_dedup,
    reference_simhash_groups,
    generate_random_text,
)
from tests.support import assert_same_rows, values


def test_packed_tokens_match_reference_pipeline(
    spark, sample_dir, sample_docs, library_tokenizer, tmp_path
):
    latest_id_by_text = {
        fold_case(text): doc_id
        for doc_id, text in sample_docs.text.sort_index().items()
    }
    texts = sample_docs.text[list(latest_id_by_text.values())].to_dict()
    roots = reference_simhash_groups(
        {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    )
    deduped_words = reference_passage_dedup(
        {root: texts[root] for root in roots.values()}
    )
    tokenizer = library_tokenizer(queries.WORD_VOCABULARY)
    expected_tokens = {
        doc_id: [*tokenizer.encode(" ".join(words)).ids, 0]
        for doc_id, words in deduped_words.items()
        if words
    }

    corpus_pipeline.main([sample_dir, str(tmp_path / "sequences")])
    sequences = pd.read_parquet(tmp_path / "sequences")
    actual_chunks = []
    for row in sequences.itertuples():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual_chunks += [
            (doc_id, chunk.tolist())
            for doc_id, chunk in zip(row.doc_ids.tolist(), chunks, strict=True)
        ]
    expected_chunks = [
        (doc_id, token_ids[start : start + 2048])
        for doc_id, token_ids in expected_tokens.items()
        for start in range(0, len(token_ids), 2048)
    ]
    assert sorted(actual_chunks) == sorted(expected_chunks) and len(
        expected_tokens
    ) < len(sample_docs)
    assert sequences.lengths.map(sum).max() == 2048


def test_each_stage_filters_expected_content_and_preserves_schema(spark):
    long_text = generate_random_text(40_000, 1)
    passage = generate_random_text(60, 2)
    texts = {
        1: None,
        2: "",
        3: "404 !!",
        4: long_text,
        5: long_text.upper(),
        6: long_text + " fig",
        7: passage,
        None: generate_random_text(30, 3),
    }
    texts |= {
        8: f"{generate_random_text(200, 4)}\n{passage}",
        9: generate_random_text(40, 5, "ωψχ"),
    }
    rows = [
        (doc_id, text, "aa" if doc_id == 4 else None, -1)
        for doc_id, text in texts.items()
    ]
    docs = documents(
        spark,
        [*rows, rows[6]],
        "doc_id bigint, text string, lang string, n_chars bigint",
    )
    input_dtypes = docs.dtypes

    expected_ids_by_stage = [
        [None, 4, 5, 6, 7, 7, 8],
        [None, 5, 6, 7, 8],
        [None, 5, 7, 8],
        [None, 5, 7, 8],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=False
    ):
        docs = store(stage(spark, docs, ""), name)
        assert docs.dtypes == input_dtypes
        assert_same_rows(
            values(docs.select("doc_id")), [(doc_id,) for doc_id in expected_ids]
        )
    deduped_row = docs.where("doc_id = 8").first()
    assert (
        deduped_row.text == f"{generate_random_text(200, 4)}\n"
        and deduped_row.n_chars == len(deduped_row.text)
    )
    assert {
        row.doc_id for row in corpus_pipeline.pack_sequences(spark, docs, "").collect()
    } == {None, 5, 7, 8}


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    rows = [(1, "word", None), (2, "12", None), (3, None, None)]
    docs = documents(spark, rows, "doc_id int, text string, lang string")
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]


def test_downstream_stages_handle_null_and_empty_texts(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, " "), (3, " "), (4, "word")])
    expected_ids_by_stage = [[2, 3, 4], [1, 4], [1, 2, 3, 3, 4], [1, 2, 3, 3, 4]]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[1:], expected_ids_by_stage, strict=True
    ):
        assert (
            sorted(row.doc_id for row in stage(spark, docs, "").collect())
            == expected_ids
        )


def test_all_stages_handle_empty_input(spark, no_docs):
    assert all(
        values(stage(spark, no_docs, "")) == [] for _, stage in corpus_pipeline.STAGES
    )
