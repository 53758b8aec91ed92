import os

import pytest


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def texts(spark):
    """A table of texts under ids, with columns that operators could trip over."""
    def make(rows):
        return spark.createDataFrame(
            [(i, text, -1, "x", [1]) for i, text in rows],
            "doc_id long, text string, n int, key string, words array<int>")
    return make
