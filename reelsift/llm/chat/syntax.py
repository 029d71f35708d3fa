"""Chat template syntax and parser.

    {{ expression }}                                      print a value
    {% if a %} {% elif b %} {% else %} {% endif %}        branch on a condition
    {% for message in messages %} {% endfor %}            loop over turns
    {% generation %} {% endgeneration %}                  include in the loss mask
    {# comment #}

A "-" just inside a tag delimiter strips the whitespace on that side. Expressions support strings,
integers, true and false, field access (`message.role` or `message['role']`), the operators in
`_PRECEDENCE`, `not`, filters (`value | trim`) and `a if condition else b`. Function calls are not
supported.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a disallowed feature."""


class Constant(NamedTuple):
    value: str | int | bool


class Name(NamedTuple):
    path: str


class Operation(NamedTuple):
    operator: str
    operands: tuple["Expression", ...]


class ConditionalExpression(NamedTuple):
    condition: "Expression"
    then: "Expression"
    otherwise: "Expression"


class Print(NamedTuple):
    value: "Expression"


class If(NamedTuple):
    condition: "Expression"
    then: list["Statement"]
    otherwise: list["Statement"]


class Loop(NamedTuple):
    variable: str
    body: list["Statement"]


class Generation(NamedTuple):
    body: list["Statement"]


Expression = Constant | Name | Operation | ConditionalExpression
Statement = Print | If | Loop | Generation

# Ordered from lowest to highest precedence.
_PRECEDENCE = [
    level.split() for level in ("or", "and", "not", "== != < <= > >= in", "~ + -", "%")
]
_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_INSIDE_TAG = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(
    r"\{#.*?#\}|\{\{" + _INSIDE_TAG + r"\}\}|\{%" + _INSIDE_TAG + r"%\}", re.S
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.S)
_STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_TEXT, _END = "text", "the end"


def parse(source: str) -> list[Statement]:
    """Parse a template into a syntax tree."""
    return _Parser(_tokens(source)).statements_until(_END)[0]


def _tokens(source: str) -> Iterator[str]:
    """Yield each tag's delimiters and tokens, and the text between tags after a `_TEXT` marker."""
    offset, strip_start = 0, False
    for match in [*_TAG.finditer(source), None]:
        tag, text = (
            (match[0], source[offset : match.start()])
            if match
            else ("", source[offset:])
        )
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag that opens with {unclosed[0]} is not closed.")
        text = text.lstrip() if strip_start else text
        yield from (_TEXT, text.rstrip() if tag[2:3] == "-" else text)
        if match and not tag.startswith("{#"):
            tag_body = tag[2:-2].removeprefix("-").removesuffix("-")
            yield from (tag[:2], *_TOKEN.findall(tag_body), tag[-2:])
        offset = match and match.end()
        strip_start = tag[-3:-2] == "-"
    yield from ("{%", _END)


class _Parser:
    def __init__(self, tokens: Iterator[str]):
        self._tokens = deque(tokens)

    def _take(self, *expected: str) -> str:
        token = self._tokens.popleft()
        if expected and token not in expected:
            raise TemplateError(f"Expected {' or '.join(expected)}, but found {token}.")
        return token

    def _skip(self, token: str) -> bool:
        return self._tokens[0] == token and bool(self._take())

    def _word(self) -> str:
        if not self._tokens[0].isidentifier():
            raise TemplateError(
                f"Expected a name or a value, but found {self._tokens[0]}."
            )
        return self._take()

    def statements_until(self, *keywords: str) -> tuple[list[Statement], str]:
        """Parse until a tag starts with one of `keywords`; return the statements and that keyword."""
        statements = []
        while True:
            start_token = self._take(_TEXT, "{{", "{%")
            if start_token == _TEXT:
                statements.append(Print(Constant(self._take())))
            elif start_token == "{{":
                statements.append(Print(self._expression()))
                self._take("}}")
            elif (
                keyword := self._take("if", "for", "generation", *keywords)
            ) in keywords:
                return statements, keyword
            else:
                statements.append(self._block(keyword))
                self._take("%}")

    def _body(self, *keywords: str) -> tuple[list[Statement], str]:
        self._take("%}")
        return self.statements_until(*keywords)

    def _block(self, keyword: str) -> Statement:
        if keyword == "generation":
            return Generation(self._body("endgeneration")[0])
        if keyword == "for":
            variable = self._word()
            self._take("in")
            self._take("messages")
            return Loop(variable, self._body("endfor")[0])
        condition = self._expression()
        then, end_keyword = self._body("elif", "else", "endif")
        if end_keyword == "elif":
            return If(condition, then, [self._block("if")])
        return If(
            condition, then, self._body("endif")[0] if end_keyword == "else" else []
        )

    def _expression(self) -> Expression:
        value = self._operation(0)
        if not self._skip("if"):
            return value
        condition = self._operation(0)
        return ConditionalExpression(
            condition, value, self._expression() if self._skip("else") else Constant("")
        )

    def _operation(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            value = self._operand()
            while self._skip("|"):
                value = Operation(f"|{self._word()}", (value,))
            return value
        if _PRECEDENCE[level] == ["not"]:
            if self._skip("not"):
                return Operation("not", (self._operation(level),))
            return self._operation(level + 1)
        value = self._operation(level + 1)
        while self._tokens[0] in _PRECEDENCE[level]:
            value = Operation(self._take(), (value, self._operation(level + 1)))
        return value

    def _operand(self) -> Expression:
        token = self._tokens[0]
        if self._skip("("):
            inner = self._expression()
            self._take(")")
            return inner
        if token[0] in "'\"":
            return Constant(self._string())
        if token.isdecimal():
            return Constant(int(self._take()))
        if token in ("true", "false"):
            return Constant(self._take() == "true")
        path = self._word()
        while self._tokens[0] in (".", "["):
            if self._take() == ".":
                path += f".{self._word()}"
            else:
                path += f".{self._string()}"
                self._take("]")
        return Name(path)

    def _string(self) -> str:
        token = self._take()
        if token[0] not in "'\"":
            raise TemplateError(f"Expected a string, but found {token}.")
        return re.sub(
            r"\\(.)", lambda m: _STRING_ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S
        )
