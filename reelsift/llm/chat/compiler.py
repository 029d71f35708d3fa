"""Chat template compiler: type checking, constant folding and closure generation.

Templates are sandboxed by construction. A template is never evaluated as Python, and it can only
reference the supplied constants and the fields in `_MESSAGE_FIELDS` and `_LOOP_FIELDS`. All values
are strings, integers or booleans and are type-checked at compile time, so a compiled template
cannot fail on any conversation.

The single loop can access the current turn and its position, but no other turn. Any contiguous
range of turns can therefore be rendered independently of the rest of its conversation.
"""

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from reelsift.llm.chat.syntax import (
    ConditionalExpression,
    Constant,
    Expression,
    Generation,
    If,
    Loop,
    Name,
    Operation,
    Print,
    Statement,
    TemplateError,
    parse,
)

Value = str | int | bool


class TurnContext(NamedTuple):
    """A message, its zero-based position, and the number of turns in its conversation."""

    role: str
    content: str
    position: int
    total: int


class RenderedText(NamedTuple):
    """Formatted text, and the (start, end) spans of code points that the loss is computed on."""

    text: str
    loss_spans: list[tuple[int, int]]


class Field(NamedTuple):
    """A resolved name, represented by a getter that reads its value from a turn."""

    read: Callable[[TurnContext], Value]


_MESSAGE_FIELDS = {"role": lambda turn: turn.role, "content": lambda turn: turn.content}
_LOOP_FIELDS = {
    "index0": lambda turn: turn.position,
    "index": lambda turn: turn.position + 1,
    "length": lambda turn: turn.total,
    "first": lambda turn: turn.position == 0,
    "last": lambda turn: turn.position == turn.total - 1,
}
_OPERATORS = {
    "or": lambda left, right: bool(left or right),
    "and": lambda left, right: bool(left and right),
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda substring, text: substring in text,
    "~": lambda left, right: f"{left}{right}",
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % (operator.index(right) or 1),
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
}
_DUMMY_TURN = TurnContext("", "", 0, 1)

Scope = Mapping[str, Constant | Field]


def _fold_expression(node: Expression, scope: Scope) -> Expression | Field:
    """Resolve names, check types, and fold subexpressions that do not depend on the turn."""
    match node:
        case Name(path):
            if path not in scope:
                raise TemplateError(f"The name {path} is not available here.")
            return scope[path]
        case ConditionalExpression():
            condition, then, otherwise = (
                _fold_expression(child, scope) for child in node
            )
            if _infer_type(then) is not _infer_type(otherwise):
                raise TemplateError(
                    "Both sides of an if-expression must have the same type."
                )
            if isinstance(condition, Constant):
                return then if condition.value else otherwise
            return ConditionalExpression(condition, then, otherwise)
        case Operation(name, operands):
            if name not in _OPERATORS:
                raise TemplateError(f"The filter {name[1:]} does not exist.")
            folded = Operation(
                name, tuple(_fold_expression(child, scope) for child in operands)
            )
            if _infer_type(folded) is str and name == "+":
                folded = folded._replace(operator="~")
            if all(isinstance(operand, Constant) for operand in folded.operands):
                return Constant(_compile_expression(folded)(_DUMMY_TURN))
            return folded
    return node


def _infer_type(node: Expression | Field) -> type:
    """Infer the type by evaluating on a dummy turn; no operator's result type depends on values."""
    try:
        return type(_compile_expression(node)(_DUMMY_TURN))
    except TypeError as error:
        raise TemplateError(f"An operator does not fit its values: {error}") from None


def _build_print_statements(expression: Expression | Field) -> list[Statement]:
    """Print template literals and conversation values separately, as only values are escaped."""
    match expression:
        case Constant():
            return (
                [Print(Constant(str(expression.value)))]
                if expression.value != ""
                else []
            )
        case Operation("~", operands):
            return [
                statement
                for operand in operands
                for statement in _build_print_statements(operand)
            ]
        case ConditionalExpression(condition, then, otherwise):
            return [
                If(
                    condition,
                    _build_print_statements(then),
                    _build_print_statements(otherwise),
                )
            ]
    return [Print(expression)]


def _fold_statement(node: Statement, scope: Scope) -> list[Statement]:
    match node:
        case Print(value):
            return _build_print_statements(_fold_expression(value, scope))
        case Generation(body):
            return [Generation(fold(body, scope))]
        case If(condition, then, otherwise):
            condition = _fold_expression(condition, scope)
            then = fold(then, scope)
            otherwise = fold(otherwise, scope)
            if isinstance(condition, Constant):
                return then if condition.value else otherwise
            return [If(condition, then, otherwise)]
    raise TemplateError("The loop over messages cannot stand inside another block.")


def fold(statements: Iterable[Statement], scope: Scope) -> list[Statement]:
    """Fold constants, inline branches with constant conditions, and merge adjacent literals."""
    folded = []
    for statement in (
        result for node in statements for result in _fold_statement(node, scope)
    ):
        match [*folded[-1:], statement]:
            case [Print(Constant(previous_text)), Print(Constant(text))]:
                folded[-1] = Print(Constant(previous_text + text))
            case _:
                folded.append(statement)
    return folded


def _compile_expression(node: Expression | Field) -> Callable[[TurnContext], Value]:
    match node:
        case Constant(value):
            return lambda turn: value
        case ConditionalExpression():
            condition, then, otherwise = map(_compile_expression, node)
            return lambda turn: then(turn) if condition(turn) else otherwise(turn)
        case Operation(name, [operand]):
            function, compiled_operand = _OPERATORS[name], _compile_expression(operand)
            return lambda turn: function(compiled_operand(turn))
        case Operation(name, operands):
            function, (left, right) = _OPERATORS[name], map(
                _compile_expression, operands
            )
            return lambda turn: function(left(turn), right(turn))
    return node.read


# (text, whether it is under the loss mask, whether it is a conversation value)
Fragment = tuple[str, bool, bool]
# A renderer appends a turn's fragments to a list.
Renderer = Callable[[TurnContext, list[Fragment]], None]


def _build_renderer(
    statements: list[Statement], escape: Callable[[str], str], masked: bool
) -> Renderer:
    def compile_statement(node: Statement) -> Renderer:
        match node:
            case Print(Constant(text)):
                return lambda turn, fragments: fragments.append((text, masked, False))
            case Print(value):
                evaluate = _compile_expression(value)
                return lambda turn, fragments: fragments.append(
                    (escape(str(evaluate(turn))), masked, True)
                )
            case If(condition, then, otherwise):
                predicate = _compile_expression(condition)
                render_then, render_else = (
                    _build_renderer(body, escape, masked) for body in (then, otherwise)
                )
                return lambda turn, fragments: (
                    render_then if predicate(turn) else render_else
                )(turn, fragments)
        return _build_renderer(node.body, escape, True)

    renderers = [compile_statement(node) for node in statements]

    def render(turn: TurnContext, fragments: list[tuple[str, bool]]) -> None:
        for renderer in renderers:
            renderer(turn, fragments)

    return renderers[0] if len(renderers) == 1 else render


def _build_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise TemplateError(
            "A control string needs two characters, and cannot hold a backslash."
        )
    pattern = re.compile(
        "|".join([r"\\", *(f"(?={re.escape(c)})." for c in control_strings)]), re.S
    )
    reserved = ["\\", *control_strings]
    return lambda text: (
        pattern.sub(r"\g<0>\\", text) if any(s in text for s in reserved) else text
    )


def _build_boundary_escaper(
    control_strings: Sequence[str],
) -> Callable[[TurnContext, list[Fragment]], Iterator[Fragment]]:
    """Build an escaper that adds a backslash at each value boundary a control string could span."""
    splits = [
        (control[:i], control[i:])
        for control in control_strings
        for i in range(1, len(control))
    ]
    all_controls = "".join(control_strings)

    def get_separator(text: str, boundary: int) -> str:
        needs_escape = text[
            max(boundary - 1, 0) : boundary + 1
        ] in all_controls and any(
            prefix.endswith(text[max(boundary - len(prefix), 0) : boundary])
            and suffix.startswith(text[boundary : boundary + len(suffix)])
            for prefix, suffix in splits
        )
        return "\\" * needs_escape

    def escape_boundaries(
        turn: TurnContext, fragments: list[Fragment]
    ) -> Iterator[Fragment]:
        # An adjacent turn may contain anything. If there is none, a backslash sentinel blocks a match.
        before = "\\" * (turn.position == 0)
        after = "\\" * (turn.position == turn.total - 1)
        turn_text = "".join([before, *(fragment[0] for fragment in fragments), after])
        end, last_boundary = len(before), None
        for text, masked, is_value in fragments:
            start, end = end, end + len(text)
            if is_value and text:
                prefix = (
                    "" if start == last_boundary else get_separator(turn_text, start)
                )
                text = prefix + text + get_separator(turn_text, end)
                last_boundary = end
            yield text, masked, is_value

    return escape_boundaries


def unescape(text: str) -> str:
    """Unescape a rendered value, regardless of which control strings were used."""
    return re.sub(r"\\(.?)", r"\1", text, flags=re.S)


class ChatTemplate:
    """A compiled template with exactly one top-level loop over `messages`.

    `constants` defines the other names the template may use. Rendered conversation values are
    escaped so that they contain none of the `control_strings`: a backslash is inserted after the
    first character of each occurrence, and after every backslash. One is also inserted at the
    boundary of a value that would form a control string with the adjacent text. `unescape` is the
    exact inverse.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str] = (),
        constants: Mapping[str, Value] | None = None,
    ):
        if not all(
            isinstance(value, str | int) for value in (constants or {}).values()
        ):
            raise TemplateError("Constants must be strings, integers or truth values.")
        tree = parse(source)
        loop_indices = [i for i, node in enumerate(tree) if isinstance(node, Loop)]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one loop over messages at its top level."
            )
        header = tree[: loop_indices[0]]
        loop = tree[loop_indices[0]]
        footer = tree[loop_indices[0] + 1 :]

        outer_scope = {
            name: Constant(value) for name, value in (constants or {}).items()
        }
        loop_scope = outer_scope | {
            f"loop.{name}": Field(getter) for name, getter in _LOOP_FIELDS.items()
        }
        loop_scope |= {
            f"{loop.variable}.{name}": Field(getter)
            for name, getter in _MESSAGE_FIELDS.items()
        }
        self.sections = (
            fold(header, outer_scope),
            fold(loop.body, loop_scope),
            fold(footer, outer_scope),
        )
        escape = _build_escaper(control_strings)
        self._renderers = [
            _build_renderer(section, escape, False) for section in self.sections
        ]
        self._guard = _build_boundary_escaper(control_strings)

    def render(self, turns: Iterable[TurnContext]) -> RenderedText:
        """Render consecutive turns.

        Text before and after the loop is emitted with a conversation's first and last turn.
        """
        render_header, render_turn, render_footer = self._renderers
        fragments = []
        for turn in turns:
            turn_fragments = []
            if turn.position == 0:
                render_header(turn, turn_fragments)
            render_turn(turn, turn_fragments)
            if turn.position == turn.total - 1:
                render_footer(turn, turn_fragments)
            fragments += self._guard(turn, turn_fragments)

        spans, end = [], 0
        for text, masked, _ in fragments:
            start, end = end, end + len(text)
            if masked and text:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
                )
        return RenderedText("".join(fragment[0] for fragment in fragments), spans)
