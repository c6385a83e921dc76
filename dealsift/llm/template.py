"""A small compiler for chat templates.

The language is a safe part of the usual chat template syntax: text, ``{{ value
}}`` with filters, ``if``/``elif``/``else``, ``for`` and ``generation`` blocks,
which mark what a model should learn to write. Values are strings, names,
fields (``message.role`` or ``message['role']``), ``+``, ``==``, ``!=``, ``not``,
``and`` and ``or``. There are no calls and no access to Python objects.

``compile_template`` parses the source into a tree, folds constants, and turns
the tree into closures. Rendering yields pieces of text with their marks as they
come, and takes its lists from iterators, so a conversation of any length needs
memory for one message.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Piece = tuple[str, bool]

_TAG = re.compile(r"\{\{(-?)(.*?)(-?)\}\}|\{%(-?)(.*?)(-?)%\}|\{#.*?#\}", re.DOTALL)
_LEXEME = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|([A-Za-z_]\w*)|(==|!=|[.|+()\[\]]))""", re.DOTALL)
_WORDS = {"and", "or", "not", "in", "true", "false"}


class TemplateError(ValueError):
    """The template is not valid."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    of: object
    name: str


@dataclass(frozen=True)
class Apply:
    """A filter (by name) or an operator applied to values."""

    what: str
    values: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class If:
    condition: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class For:
    name: str
    over: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "not": lambda a: not a, "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}
FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "upper": str.upper, "lower": str.lower}


class _Expression:
    def __init__(self, source: str, filters: dict):
        self.filters, self.tokens, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _LEXEME.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()

    def take(self, *symbols: str) -> str | None:
        if self.tokens and (self.tokens[0][2] or self.tokens[0][1]) in symbols:
            token = self.tokens.pop(0)
            return token[2] or token[1]
        return None

    def name(self) -> str:
        if not self.tokens or not self.tokens[0][1] or self.tokens[0][1] in _WORDS:
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def need(self, symbol: str) -> None:
        if not self.take(symbol):
            raise TemplateError(f"{symbol!r} is missing")

    def whole(self):
        value = self.chain("or", lambda: self.chain("and", self.negated))
        if self.tokens:
            raise TemplateError(f"unexpected {next(filter(None, self.tokens[0]))!r}")
        return value

    def chain(self, word: str, part: Callable):
        value = part()
        while self.take(word):
            value = Apply(word, (value, part()))
        return value

    def negated(self):
        if self.take("not"):
            return Apply("not", (self.negated(),))
        value = self.chain("+", self.filtered)
        symbol = self.take("==", "!=")
        return Apply(symbol, (value, self.chain("+", self.filtered))) if symbol else value

    def filtered(self):
        value = self.simple()
        while self.take("|"):
            name = self.name()
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = Apply(name, (value,))
        return value

    def simple(self):
        if self.take("("):
            value = self.chain("or", lambda: self.chain("and", self.negated))
            self.need(")")
        elif self.tokens and self.tokens[0][0]:
            value = Const(self.text())
        elif word := self.take("true", "false"):
            value = Const(word == "true")
        else:
            value = Name(self.name())
        while symbol := self.take(".", "["):
            if symbol == ".":
                value = Field(value, self.name())
            else:
                if not self.tokens or not self.tokens[0][0]:
                    raise TemplateError("a field name is missing")
                value = Field(value, self.text())
                self.need("]")
        return value

    def text(self) -> str:
        escapes = {"n": "\n", "t": "\t"}
        return re.sub(r"\\(.)", lambda m: escapes.get(m[1], m[1]), self.tokens.pop(0)[0][1:-1], flags=re.DOTALL)


def parse(source: str, filters: dict | None = None) -> tuple:
    """The template's syntax tree, a tuple of nodes."""
    filters = FILTERS | (filters or {})
    parts, at, trim = [], 0, False
    for tag in _TAG.finditer(source):
        text = source[at:tag.start()]
        text = text.lstrip() if trim else text
        parts.append(("text", text.rstrip() if tag[1] or tag[4] else text))
        if tag[2] is not None:
            parts.append(("value", tag[2]))
        elif tag[5] is not None:
            parts.append(("block", tag[5].strip()))
        at, trim = tag.end(), bool(tag[3] or tag[6])
    parts.append(("text", source[at:].lstrip() if trim else source[at:]))
    parts.reverse()

    def body(*ends: str) -> tuple[tuple, str]:
        nodes = []
        while parts:
            kind, text = parts.pop()
            if kind == "text":
                nodes.append(Output(Const(text)))
            elif kind == "value":
                nodes.append(Output(_Expression(text, filters).whole()))
            else:
                word, _, rest = text.partition(" ")
                if word in ends:
                    return tuple(nodes), text
                nodes.append(block(word, rest))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(nodes), ""

    def block(word: str, rest: str):
        if word == "if":
            then, end = body("elif", "else", "endif")
            condition = _Expression(rest, filters).whole()
            if end.startswith("elif"):
                return If(condition, then, (block("if", end[4:]),))
            return If(condition, then, body("endif")[0] if end == "else" else ())
        if word == "for":
            name, _, over = rest.partition(" in ")
            return For(name.strip(), _Expression(over, filters).whole(), body("endfor")[0])
        if word == "generation":
            return Generation(body("endgeneration")[0])
        raise TemplateError(f"unexpected {word!r}")

    return body()[0]


def fold(node, functions: dict):
    """The same tree with all that is known in advance worked out: operators and
    filters on constants, branches never taken, and neighbouring texts."""
    again = lambda x: fold(x, functions)
    if isinstance(node, tuple):
        nodes: list = []
        for x in map(again, node):
            for x in x if isinstance(x, tuple) else (x,):
                last = nodes[-1] if nodes else None
                if isinstance(x, Output) and isinstance(x.value, Const):
                    if isinstance(last, Output) and isinstance(last.value, Const):
                        x = Output(Const(last.value.value + x.value.value))
                        nodes.pop()
                    if x.value.value == "":
                        continue
                nodes.append(x)
        return tuple(nodes)
    if isinstance(node, Apply):
        values = tuple(map(again, node.values))
        known = all(isinstance(v, Const) for v in values)
        return Const(functions[node.what](*(v.value for v in values))) if known else Apply(node.what, values)
    if isinstance(node, Field):
        return Field(again(node.of), node.name)
    if isinstance(node, Output):
        return Output(again(node.value))
    if isinstance(node, If):
        condition = again(node.condition)
        if isinstance(condition, Const):
            return again(node.then if condition.value else node.otherwise)
        return If(condition, again(node.then), again(node.otherwise))
    if isinstance(node, For):
        return For(node.name, again(node.over), again(node.body))
    if isinstance(node, Generation):
        return Generation(again(node.body))
    return node


def _value(node, functions: dict) -> Callable[[dict], object]:
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope.get(node.name, "")
    if isinstance(node, Field):
        of = _value(node.of, functions)
        return lambda scope: found.get(node.name, "") if isinstance(found := of(scope), dict) else ""
    if node.what in ("and", "or"):
        left, right = (_value(v, functions) for v in node.values)
        return (lambda scope: left(scope) and right(scope)) if node.what == "and" else (lambda scope: left(scope) or right(scope))
    apply, values = functions[node.what], [_value(v, functions) for v in node.values]
    return lambda scope: apply(*(value(scope) for value in values))


def _renderer(nodes: tuple, functions: dict, marked: bool = False) -> Callable[[dict], Iterator[Piece]]:
    def one(node) -> Callable[[dict], Iterator[Piece]]:
        if isinstance(node, Output):
            value = _value(node.value, functions)
            return lambda scope: iter(((value(scope), marked),))
        if isinstance(node, Generation):
            return _renderer(node.body, functions, True)
        if isinstance(node, If):
            condition = _value(node.condition, functions)
            then, otherwise = (_renderer(x, functions, marked) for x in (node.then, node.otherwise))
            return lambda scope: then(scope) if condition(scope) else otherwise(scope)
        over, body = _value(node.over, functions), _renderer(node.body, functions, marked)

        def loop(scope: dict) -> Iterator[Piece]:
            items = iter(over(scope))
            item, first = next(items, None), True
            while item is not None:
                following = next(items, None)
                yield from body(scope | {node.name: item, "loop": {"first": first, "last": following is None}})
                item, first = following, False

        return loop

    steps = [one(node) for node in nodes]

    def render(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return render


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[..., Iterator[Piece]]:
    """A function that renders the template with the values given by name, as
    pieces ``(text, inside a generation block)``. Unknown names and fields are
    empty. Raises ``TemplateError`` for an invalid template."""
    functions = OPERATORS | FILTERS | (filters or {})
    render = _renderer(fold(parse(source, filters), functions), functions)
    return lambda **values: render(values)
