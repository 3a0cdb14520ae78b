import os

import pytest

from varzea.llm import jobs


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer_file()


@pytest.fixture(scope="session")
def frame(spark):
    """Rows of (doc_id, text), with more columns whose names the operators use themselves."""

    def make(rows, schema="doc_id long, text string"):
        wide = [(*r, "x", 1) for r in rows]
        return spark.createDataFrame(wide, f"{schema}, hash string, item int")

    return make
