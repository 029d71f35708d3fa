"""Render conversations as training text with loss mask spans."""

from reelsift.llm.chat.compiler import ChatTemplate
from reelsift.llm.chat.formatting import format_conversations
from reelsift.llm.chat.syntax import TemplateError
from reelsift.llm.chat.tagged import TAGGED_TURNS, audit_tagged_turns

__all__ = [
    "TAGGED_TURNS",
    "ChatTemplate",
    "TemplateError",
    "audit_tagged_turns",
    "format_conversations",
]
