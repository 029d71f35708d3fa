"""Exact BM25 top-k search using block-max WAND over a sharded inverted index."""

from reelsift.llm.bm25.index import SearchIndex
from reelsift.llm.bm25.search import search
from reelsift.llm.bm25.wand import Bm25

__all__ = ["Bm25", "SearchIndex", "search"]
