import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """The folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with the other columns of such a table."""

    def make(rows, partitions=3):
        rows = [(i, t, "en", "src", len(t) if t is not None else None) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(partitions)

    return make
