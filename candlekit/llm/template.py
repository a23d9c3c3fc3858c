"""A small template language for chat formats, compiled to Python closures.

``{{ value }}`` writes a value and ``{% ... %}`` holds a statement: ``if``,
``elif``, ``else``, ``for NAME in LIST``, ``set NAME = VALUE``, ``generation``
(its text is what a model learns to write) and their ``end...`` words.  ``{# #}`` is a comment; a ``-`` inside a
mark drops the white space beside it.  Values are strings, whole numbers,
``true``, ``false``, ``none``, names, ``a.b``, ``a['b']``, the operators below
and ``value | filter``.

Templates are sandboxed: they see only the data and filters handed to them,
``.`` reads keys of dictionaries and never Python attributes, nothing can be
called, and loops run over given lists alone.

A template is parsed into a syntax tree, parts without names are computed
once, and each remaining node becomes a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

MARK = re.compile(r"\{\{(-?)(.*?)(-?)\}\}|\{%(-?)(.*?)(-?)%\}|\{#(-?).*?(-?)#\}", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:(\d+)|'([^']*)'|"([^"]*)"|([A-Za-z_]\w*)|(==|!=|<=|>=|[-+~%<>|.()\[\]=]))""")
ESCAPES = {r"\n": "\n", r"\t": "\t", r"\\": "\\"}


class TemplateError(ValueError):
    """The template can't be parsed, or its values don't fit together."""


def shown(value: Any) -> str:
    return "" if value is None else str(value)


def member(holder: Any, key: Any) -> Any:
    """``holder[key]`` for dictionaries and lists; none when there is no such entry."""
    if isinstance(holder, Mapping):
        return holder.get(key)
    if isinstance(holder, list) and isinstance(key, int) and -len(holder) <= key < len(holder):
        return holder[key]
    return None


#: Binding strength and meaning of every operator between two values.
OPERATORS: dict[str, tuple[int, Callable[[Any, Any], Any]]] = {
    "or": (1, lambda a, b: a or b),
    "and": (2, lambda a, b: a and b),
    "==": (4, lambda a, b: a == b),
    "!=": (4, lambda a, b: a != b),
    "<": (4, lambda a, b: a < b),
    ">": (4, lambda a, b: a > b),
    "<=": (4, lambda a, b: a <= b),
    ">=": (4, lambda a, b: a >= b),
    "in": (4, lambda a, b: a in (b or ())),
    "~": (5, lambda a, b: shown(a) + shown(b)),
    "+": (6, lambda a, b: a + b),
    "-": (6, lambda a, b: a - b),
    "%": (7, lambda a, b: int(a) % int(b)),
}
NOT_STRENGTH = 3
FILTERS: dict[str, Callable[[Any], Any]] = {
    "trim": lambda v: shown(v).strip(),
    "upper": lambda v: shown(v).upper(),
    "lower": lambda v: shown(v).lower(),
    "length": lambda v: len(v or ()),
}
WORDS = {"true": True, "false": False, "none": None}


class Value(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    """A function without side effects, applied to the values of its parts."""

    function: Callable[..., Any]
    parts: tuple


class Write(NamedTuple):
    value: Any


class If(NamedTuple):
    test: Any
    then: list
    other: list


class For(NamedTuple):
    name: str
    items: Any
    body: list


class Set(NamedTuple):
    name: str
    value: Any


class Generation(NamedTuple):
    body: list


class Expression:
    """Parser of one expression."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self.tokens, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            kind = found.lastindex
            self.tokens.append((("number", "string", "string", "word", "sign")[kind - 1], found[kind]))
            at = found.end()
        self.tokens.append(("end", ""))
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        """The next token's text if it is one of ``wanted``, and move on."""
        kind, text = self.tokens[self.at]
        if kind in ("word", "sign") and text in wanted:
            self.at += 1
            return text
        return None

    def need(self, *wanted: str) -> str:
        if (text := self.take(*wanted)) is None:
            raise TemplateError(f"expected {' or '.join(wanted)}, found {self.tokens[self.at][1]!r}")
        return text

    def word(self) -> str:
        kind, text = self.tokens[self.at]
        if kind != "word":
            raise TemplateError(f"expected a name, found {text!r}")
        self.at += 1
        return text

    def whole(self) -> Any:
        value = self.value(0)
        if self.tokens[self.at][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return value

    def value(self, least: int) -> Any:
        if self.take("not"):
            left = Apply(lambda v: not v, (self.value(NOT_STRENGTH),))
        else:
            left = self.single()
        while True:
            sign = self.tokens[self.at][1] if self.tokens[self.at][0] in ("word", "sign") else ""
            strength, function = OPERATORS.get(sign, (0, None))
            if function is None or strength <= least:
                return left
            self.at += 1
            left = Apply(function, (left, self.value(strength)))

    def single(self) -> Any:
        kind, text = self.tokens[self.at]
        self.at += 1
        if kind == "number":
            value = Value(int(text))
        elif kind == "string":
            value = Value(re.sub(r"\\[nt\\]", lambda m: ESCAPES[m[0]], text))
        elif kind == "word":
            value = Value(WORDS[text]) if text in WORDS else Name(text)
        elif text == "(":
            value = self.value(0)
            self.need(")")
        else:
            raise TemplateError(f"expected a value, found {text!r}")
        while sign := self.take(".", "[", "|"):
            if sign == ".":
                value = Apply(member, (value, Value(self.word())))
            elif sign == "[":
                value = Apply(member, (value, self.value(0)))
                self.need("]")
            else:
                name = self.word()
                if name not in self.filters:
                    raise TemplateError(f"no filter {name!r}")
                value = Apply(self.filters[name], (value,))
        return value


def parsed(source: str, filters: Mapping[str, Callable]) -> list:
    """The syntax tree of a template: a list of statements."""
    pieces, at, strip = [], 0, False
    for mark in MARK.finditer(source):
        text = source[at : mark.start()]
        text = text.lstrip() if strip else text
        before, after = (mark[1] or mark[4] or mark[7]), (mark[3] or mark[6] or mark[8])
        pieces.append(("text", text.rstrip() if before else text))
        if mark[2] is not None:
            pieces.append(("value", mark[2]))
        elif mark[5] is not None:
            pieces.append(("statement", mark[5]))
        at, strip = mark.end(), bool(after)
    pieces.append(("text", source[at:].lstrip() if strip else source[at:]))
    pieces.reverse()

    def block(*ends: str) -> tuple[list, str, Expression | None]:
        """Statements up to one of the words in ``ends``, that word and what follows it."""
        body = []
        while pieces:
            kind, text = pieces.pop()
            if kind == "text":
                body += [Write(Value(text))] if text else []
                continue
            inside = Expression(text, filters)
            if kind == "value":
                body.append(Write(inside.whole()))
                continue
            word = inside.word()
            if word in ends:
                return body, word, inside
            if word == "if":
                body.append(condition(inside))
            elif word == "for":
                name = inside.word()
                inside.need("in")
                body.append(For(name, inside.whole(), block("endfor")[0]))
            elif word == "set":
                name = inside.word()
                inside.need("=")
                body.append(Set(name, inside.whole()))
            elif word == "generation":
                body.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected {word!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]!r}")
        return body, "", None

    def condition(inside: Expression) -> If:
        test = inside.whole()
        then, word, rest = block("elif", "else", "endif")
        if word == "elif":
            return If(test, then, [condition(rest)])
        return If(test, then, block("endif")[0] if word == "else" else [])

    return block()[0]


def folded(node: Any) -> Any:
    """``node`` with everything computed that holds no names."""
    if isinstance(node, list):
        out: list = []
        for part in map(folded, node):
            if isinstance(part, If) and isinstance(part.test, Value):
                more = part.then if part.test.value else part.other
            else:
                more = [part]
            for new in more:
                if isinstance(new, Write) and isinstance(new.value, Value):
                    text = shown(new.value.value)
                    if out and isinstance(out[-1], Write) and isinstance(out[-1].value, Value):
                        text = out.pop().value.value + text
                    new = Write(Value(text))
                out.append(new)
        return out
    if isinstance(node, Apply):
        parts = tuple(map(folded, node.parts))
        if all(isinstance(p, Value) for p in parts):
            try:
                return Value(node.function(*(p.value for p in parts)))
            except (TypeError, ValueError, ArithmeticError) as error:
                raise TemplateError(str(error)) from error
        return Apply(node.function, parts)
    if isinstance(node, (Write, If, For, Set, Generation)):
        return type(node)(*(part if isinstance(part, str) else folded(part) for part in node))
    return node


class Output:
    """Text written so far, and where generated text lies in it."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def getter(node: Any) -> Callable[[dict], Any]:
    """A closure that computes an expression from the names in scope."""
    if isinstance(node, Value):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    function, parts = node.function, [getter(p) for p in node.parts]
    if len(parts) == 1:
        return lambda scope, part=parts[0]: function(part(scope))
    return lambda scope, a=parts[0], b=parts[1]: function(a(scope), b(scope))


def writer(node: Any) -> Callable[[dict, Output], None]:
    """A closure that carries out a statement or a list of them."""
    if isinstance(node, list):
        steps = [writer(part) for part in node]

        def run(scope: dict, out: Output) -> None:
            for step in steps:
                step(scope, out)

        return run
    if isinstance(node, Write):
        value = getter(node.value)
        return lambda scope, out: out.write(shown(value(scope)))
    if isinstance(node, If):
        test, then, other = getter(node.test), writer(node.then), writer(node.other)
        return lambda scope, out: then(scope, out) if test(scope) else other(scope, out)
    if isinstance(node, Set):
        name, value = node.name, getter(node.value)
        return lambda scope, out: scope.__setitem__(name, value(scope))
    body = writer(node.body)
    if isinstance(node, Generation):

        def generate(scope: dict, out: Output) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))

        return generate
    name, items = node.name, getter(node.items)

    def loop(scope: dict, out: Output) -> None:
        rows = items(scope) or []
        for i, row in enumerate(rows):
            place = {"index": i + 1, "index0": i, "first": i == 0, "last": i == len(rows) - 1}
            body({**scope, name: row, "loop": place}, out)

    return loop


def compiled(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function from named values to the text of ``source`` and the spans of its generated parts.

    Spans count code points, end exclusive.  Values set inside a loop are forgotten after each pass.
    """
    run = writer(folded(parsed(source, {**FILTERS, **(filters or {})})))

    def render(**values: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        try:
            run(values, out)
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(str(error)) from error
        return "".join(out.parts), out.spans

    return render
