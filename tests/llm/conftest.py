"""Small document tables with odd rows for the text operators; all texts are made up."""

import os

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def frame(spark):
    """Makes a documents table with further columns, one of them named like columns that operators add."""
    def make(rows):
        return spark.createDataFrame([(i, text, "x", 1) for i, text in rows],
                                     "doc_id long, text string, score string, size int")
    return make
