"""Fixtures that provide directories of corpus tables."""

import pytest

from tests.llm.corpus import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """A small corpus with nulls, duplicates and edge-case text."""
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """A corpus in which every table is empty."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
