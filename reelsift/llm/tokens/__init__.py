"""Token counting and token id storage for tokenizers in the Hugging Face `tokenizers` format."""

from reelsift.llm.tokens.counts import count_tokens
from reelsift.llm.tokens.store import StoreSettings, TokenStore
from reelsift.llm.tokens.tokenizer import tokenizer_path

__all__ = ["StoreSettings", "TokenStore", "count_tokens", "tokenizer_path"]
