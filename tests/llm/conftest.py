"""Fixtures for the edge-case documents that every text operator must handle."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, with_conflicting_columns


@pytest.fixture
def odd_documents(table):
    """Return null, empty, duplicate and very long documents, with conflicting extra columns."""
    return with_conflicting_columns(table(TEXTS_SCHEMA, EDGE_CASE_TEXTS))


@pytest.fixture
def no_documents(table):
    return table(TEXTS_SCHEMA, [])
