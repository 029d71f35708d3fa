"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from reelsift.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from reelsift.llm.jaccard.shingles import Similarity

__all__ = ["JaccardJoin", "Similarity", "drop_near_duplicates"]
