"""A fixture that builds small documents tables."""

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; doc_id counts from 0 and sources alternate."""

    def build(texts):
        rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 5}", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build


__all__ = ["documents"]
