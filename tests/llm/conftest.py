import pytest


@pytest.fixture
def docs_of(spark):
    """A documents table from texts, with ids from 0 and columns whose names clash with results."""

    def build(texts, schema="doc_id long, text string, source string, score int, kept int"):
        rows = [(i, text, None if i % 4 == 3 else f"s{i % 4}", 7, 8) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, schema)

    return build
