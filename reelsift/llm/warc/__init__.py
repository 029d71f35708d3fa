"""Web archives (WARC 1.1): writing pages, making whole-file gzip seekable, and reading by index."""

from reelsift.llm.warc.members import normalize_archives, read_index, read_records
from reelsift.llm.warc.pages import page_id_of, write_archives

__all__ = [
    "normalize_archives",
    "page_id_of",
    "read_index",
    "read_records",
    "write_archives",
]
