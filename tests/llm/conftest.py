import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    """The folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Builds (doc_id, text) rows, with a column whose name an operator might use itself."""
    def build(*rows):
        return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, fingerprint string")
    return build
