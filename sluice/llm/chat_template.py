"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and these blocks::

    {% for m in messages %} ... {% endfor %}
    {% if a == "x" %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}      text that a model learns to write

Expressions have names, ``m.role`` fields, ``loop.first``, ``loop.last`` and
``loop.index``, quoted strings, whole numbers, ``+``, ``==``, ``!=``, ``and``,
``or``, ``not``, brackets and ``value | filter``.  Nothing else can be reached:
no calls, no Python attributes, no imports.

The source is parsed into a syntax tree, constant parts are folded, and each
node becomes a closure that yields its output piece by piece.  ``messages``
may be any iterator, so a conversation never has to fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

Piece = tuple[str, bool]
Env = dict[str, Any]
Filter = Callable[[Any], Any]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<text>"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<mark>==|!=|[().+|]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template cannot be parsed."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Lookup:
    name: str
    field: str | None = None


@dataclass(frozen=True)
class Operation:
    kind: str
    parts: tuple


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class Choice:
    branches: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


_APPLY: dict[str, Callable] = {
    "+": lambda a, b: f"{a}{b}", "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a}


class _Expression:
    """Recursive-descent parser of one expression; constant operations are folded as they are built."""

    def __init__(self, source: str, filters: Mapping[str, Filter]):
        self._filters = filters
        self._tokens: list[tuple[str, str]] = []
        at = 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:].strip()[:20]!r}")
            self._tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def parse(self) -> Any:
        tree = self._either()
        if self._tokens:
            raise TemplateError(f"unexpected {self._tokens[0][1]!r}")
        return tree

    def _next_is(self, *words: str) -> str | None:
        if self._tokens and self._tokens[0][0] != "text" and self._tokens[0][1] in words:
            return self._tokens.pop(0)[1]
        return None

    def _either(self) -> Any:
        tree = self._both()
        while self._next_is("or"):
            other = self._both()
            tree = (tree if tree.value else other) if isinstance(tree, Constant) else Operation("or", (tree, other))
        return tree

    def _both(self) -> Any:
        tree = self._negation()
        while self._next_is("and"):
            other = self._negation()
            tree = (other if tree.value else tree) if isinstance(tree, Constant) else Operation("and", (tree, other))
        return tree

    def _negation(self) -> Any:
        if self._next_is("not"):
            return self._fold("not", self._negation())
        tree = self._sum()
        while kind := self._next_is("==", "!="):
            tree = self._fold(kind, tree, self._sum())
        return tree

    def _sum(self) -> Any:
        tree = self._filtered()
        while self._next_is("+"):
            tree = self._fold("+", tree, self._filtered())
        return tree

    def _filtered(self) -> Any:
        tree = self._atom()
        while self._next_is("|"):
            kind, name = self._tokens.pop(0) if self._tokens else ("", "")
            if kind != "name" or name not in self._filters:
                raise TemplateError(f"unknown filter {name!r}")
            tree = Constant(self._filters[name](tree.value)) if isinstance(tree, Constant) else Operation(f"|{name}", (tree,))
        return tree

    def _atom(self) -> Any:
        kind, word = self._tokens.pop(0) if self._tokens else ("", "")
        if kind == "text":
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.DOTALL))
        if kind == "number":
            return Constant(int(word))
        if kind == "name":
            if self._next_is("."):
                kind, field = self._tokens.pop(0) if self._tokens else ("", "")
                if kind != "name":
                    raise TemplateError(f"{word}. needs a field name")
                return Lookup(word, field)
            return Lookup(word)
        if word == "(":
            tree = self._either()
            if not self._next_is(")"):
                raise TemplateError("missing )")
            return tree
        raise TemplateError(f"unexpected {word or 'end of expression'!r}")

    @staticmethod
    def _fold(kind: str, *parts: Any) -> Any:
        if all(isinstance(part, Constant) for part in parts):
            return Constant(_APPLY[kind](*(part.value for part in parts)))
        return Operation(kind, parts)


def parse(source: str, filters: Mapping[str, Filter]) -> tuple:
    """The syntax tree of a template: a tuple of nodes, with neighbouring constant text joined."""
    items: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(source):
        items += [("text", source[at:tag.start()]), ("value", tag[1]) if tag[1] is not None else ("block", tag[2].strip())]
        at = tag.end()
    items = [item for item in [*items, ("text", source[at:])] if item != ("text", "")]

    def body(*ends: str) -> tuple[tuple, str]:
        nodes: list = []
        while items:
            kind, word = items.pop(0)
            first, _, rest = word.partition(" ") if kind == "block" else ("", "", "")
            if kind == "text":
                node: Any = Output(Constant(word))
            elif kind == "value":
                node = Output(_Expression(word, filters).parse())
            elif first in ends:
                return tuple(nodes), word
            elif first == "for" and (found := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.DOTALL)):
                node = Loop(found[1], _Expression(found[2], filters).parse(), body("endfor")[0])
            elif first == "if":
                branches, word = [], f"if {rest}"
                while not word.startswith("endif"):
                    test = Constant(True) if word == "else" else _Expression(word.partition(" ")[2], filters).parse()
                    inner, word = body("elif", "else", "endif")
                    branches.append((test, inner))
                node = Choice(tuple(b for b in branches if not isinstance(b[0], Constant) or b[0].value))
            elif word == "generation":
                node = Generation(body("endgeneration")[0])
            else:
                raise TemplateError(f"unexpected block {word!r}")
            if isinstance(node, Output) and isinstance(node.value, Constant) and nodes and isinstance(nodes[-1], Output) \
                    and isinstance(nodes[-1].value, Constant):
                node = Output(Constant(f"{nodes.pop().value.value}{node.value.value}"))
            nodes.append(node)
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""
    return body()[0]


def _with_place(items: Iterable[Any]) -> Iterator[tuple[Any, dict[str, Any]]]:
    """Each item with its loop fields; looks one item ahead to know the last."""
    source = iter(items)
    index, item = 1, next(source, source)
    while item is not source:
        following = next(source, source)
        yield item, {"first": index == 1, "last": following is source, "index": index}
        index, item = index + 1, following


class Template:
    """A compiled template.  ``render`` yields pieces of text and whether a model learns to write them."""

    def __init__(self, source: str, filters: Mapping[str, Filter] | None = None):
        self._filters = dict(filters or {})
        self._run = self._sequence(parse(source, self._filters))

    def render(self, **names: Any) -> Iterator[Piece]:
        return self._run(names, False)

    def _value(self, tree: Any) -> Callable[[Env], Any]:
        if isinstance(tree, Constant):
            return lambda env: tree.value
        if isinstance(tree, Lookup):
            if tree.field is None:
                return lambda env: env.get(tree.name, "")
            return lambda env: env.get(tree.name, {}).get(tree.field, "")
        parts = [self._value(part) for part in tree.parts]
        if tree.kind == "or":
            return lambda env: parts[0](env) or parts[1](env)
        if tree.kind == "and":
            return lambda env: parts[0](env) and parts[1](env)
        apply = self._filters[tree.kind[1:]] if tree.kind[0] == "|" else _APPLY[tree.kind]
        return lambda env: apply(*(part(env) for part in parts))

    def _sequence(self, nodes: tuple) -> Callable[[Env, bool], Iterator[Piece]]:
        steps = [self._node(node) for node in nodes]

        def run(env: Env, learnt: bool) -> Iterator[Piece]:
            for step in steps:
                yield from step(env, learnt)
        return run

    def _node(self, node: Any) -> Callable[[Env, bool], Iterator[Piece]]:
        if isinstance(node, Output):
            value = self._value(node.value)
            return lambda env, learnt: iter(((str(value(env)), learnt),))
        if isinstance(node, Generation):
            inner = self._sequence(node.body)
            return lambda env, learnt: inner(env, True)
        if isinstance(node, Choice):
            branches = [(self._value(test), self._sequence(body)) for test, body in node.branches]
            return lambda env, learnt: next((body(env, learnt) for test, body in branches if test(env)), iter(()))
        over, body = self._value(node.over), self._sequence(node.body)

        def loop(env: Env, learnt: bool) -> Iterator[Piece]:
            for item, place in _with_place(over(env)):
                yield from body({**env, node.name: item, "loop": place}, learnt)
        return loop
