import os

import pandas as pd
import pytest
import tokenizers

from farelane.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, enumerate(EDGE_CASE_TEXTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [], "doc_id bigint, text string, lang string")


@pytest.fixture(scope="session")
def word_tokenizer():
    return queries.load_tokenizer(queries.WORD_VOCABULARY)


@pytest.fixture(scope="session")
def library_tokenizer():
    """Return a function that loads a vocabulary file with the ``tokenizers`` library."""
    return lambda name: tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
