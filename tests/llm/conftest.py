import pytest

from tests.made_up import create_df


@pytest.fixture
def documents(spark):
    """Return a DataFrame factory taking texts (numbered from 0) or ``(doc_id, text)`` pairs."""

    def build(texts):
        rows = [
            text if isinstance(text, tuple) else (i, text)
            for i, text in enumerate(texts)
        ]
        return create_df(spark, rows, "doc_id bigint, text string")

    return build


@pytest.fixture
def ids(spark):
    """Return a factory that builds a ``doc_id`` DataFrame from integers."""
    return lambda doc_ids: create_df(
        spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint"
    )
