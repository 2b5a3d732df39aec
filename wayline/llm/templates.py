"""A small sandboxed template language for chat formats, compiled to Python closures.

A template mixes text with tags::

    {% for turn in turns %} ... {% endfor %}
    {% if turn.role == 'user' and not loop.first %} ... {% else %} ... {% endif %}
    {{ turn.text | escape }}
    {% generation %} ... {% endgeneration %}

Expressions know text literals, names with dotted keys, ``==``, ``!=``, ``not``, ``and``,
``or`` and the filters given to the compiler.  They can't call anything else or reach
Python attributes: a dotted name only looks up dictionary keys, and an unknown one is an
error.  ``{% generation %}`` marks what a model would have produced; rendering returns
the marked character ranges beside the text.

Compiling has three steps: parse the template into a tree of tuples, fold constants
(filters and comparisons of literals, ifs with a known condition, neighbouring texts),
and turn every node into a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

Filters = Mapping[str, Callable[[str], str]]
TAG = re.compile(r"\{%\s*(.*?)\s*%\}|\{\{\s*(.*?)\s*\}\}", re.S)
TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_][\w.]*)|(==|!=|\||\(|\)))")
FOR = re.compile(r"for\s+([A-Za-z_]\w*)\s+in\s+([A-Za-z_][\w.]*)")


class TemplateError(ValueError):
    """The template can't be parsed, or it names something that doesn't exist."""


@dataclass
class Output:
    """Rendered pieces, their total length and the marked ranges."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    marks: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


# --- parsing -------------------------------------------------------------------------

class ExpressionParser:
    """Recursive descent: or < and < not < comparison < filter < value."""

    def __init__(self, source: str, filters: Filters):
        self.tokens, self.filters, at = [], filters, 0
        while source[at:].strip():
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(found.group().strip())
            at = found.end()

    def take(self, *expected: str) -> str | None:
        if self.tokens and (not expected or self.tokens[0] in expected):
            return self.tokens.pop(0)
        return None

    def parse(self) -> tuple:
        node = self.any_of()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return node

    def any_of(self) -> tuple:
        node = self.all_of()
        while self.take("or"):
            node = ("or", node, self.all_of())
        return node

    def all_of(self) -> tuple:
        node = self.negation()
        while self.take("and"):
            node = ("and", node, self.negation())
        return node

    def negation(self) -> tuple:
        return ("not", self.negation()) if self.take("not") else self.comparison()

    def comparison(self) -> tuple:
        node = self.filtered()
        sign = self.take("==", "!=")
        return (sign, node, self.filtered()) if sign else node

    def filtered(self) -> tuple:
        node = self.value()
        while self.take("|"):
            name = self.take()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            node = ("filter", name, node)
        return node

    def value(self) -> tuple:
        token = self.take()
        if token == "(":
            node = self.any_of()
            if not self.take(")"):
                raise TemplateError("missing )")
            return node
        if token is None or token in ("==", "!=", "|", ")", "and", "or"):
            raise TemplateError("a value is missing")
        return ("const", token[1:-1]) if token[0] in "'\"" else ("name", token.split("."))


def parse_template(source: str, filters: Filters) -> list[tuple]:
    """The template's tree: text, print, if, for and generation nodes."""
    root: list[tuple] = []
    stack: list[tuple[str, list, tuple]] = [("", root, ())]
    at = 0
    for tag in TAG.finditer(source):
        body = stack[-1][1]
        body.append(("text", source[at:tag.start()]))
        at = tag.end()
        if tag[2] is not None:
            body.append(("print", ExpressionParser(tag[2], filters).parse()))
            continue
        word, _, rest = tag[1].partition(" ")
        if word == "for" and (loop := FOR.fullmatch(tag[1])):
            stack.append(("for", [], (loop[1], ("name", loop[2].split(".")))))
        elif word == "if":
            stack.append(("if", [], (ExpressionParser(rest, filters).parse(),)))
        elif word == "generation":
            stack.append(("generation", [], ()))
        elif word == "else" and stack[-1][0] == "if":
            _, then, (condition,) = stack.pop()
            stack.append(("else", [], (condition, then)))
        elif word in ("endfor", "endif", "endgeneration") and (
                stack[-1][0] in (("if", "else") if word == "endif" else (word[3:],))):
            kind, inner, extra = stack.pop()
            node = ("if", *extra, inner) if kind == "else" else (
                ("if", *extra, inner, []) if kind == "if" else (kind, *extra, inner))
            stack[-1][1].append(node)
        else:
            raise TemplateError(f"unexpected tag {tag[1]!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} isn't closed")
    root.append(("text", source[at:]))
    return root


# --- constant folding ----------------------------------------------------------------

def fold_expression(node: tuple, filters: Filters) -> tuple:
    if node[0] in ("const", "name"):
        return node
    if node[0] == "filter":
        inner = fold_expression(node[2], filters)
        return ("const", filters[node[1]](inner[1])) if inner[0] == "const" else (
            "filter", node[1], inner)
    parts = [fold_expression(part, filters) for part in node[1:]]
    if all(part[0] == "const" for part in parts):
        return ("const", expression_closure((node[0], *parts), filters)({}))
    return (node[0], *parts)


def fold(nodes: list[tuple], filters: Filters) -> list[tuple]:
    folded: list[tuple] = []

    def add(node: tuple) -> None:
        if node[0] == "text" and folded and folded[-1][0] == "text":
            folded[-1] = ("text", folded[-1][1] + node[1])
        elif node != ("text", ""):
            folded.append(node)

    for node in nodes:
        if node[0] == "print":
            value = fold_expression(node[1], filters)
            add(("text", as_text(value[1])) if value[0] == "const" else ("print", value))
        elif node[0] == "if":
            condition = fold_expression(node[1], filters)
            branches = [fold(branch, filters) for branch in node[2:]]
            if condition[0] == "const":
                for inner in branches[0 if condition[1] else 1]:
                    add(inner)
            else:
                add(("if", condition, *branches))
        elif node[0] in ("for", "generation"):
            add((*node[:-1], fold(node[-1], filters)))
        else:
            add(node)
    return folded


# --- closures ------------------------------------------------------------------------

def as_text(value) -> str:
    return "" if value is None else str(value)


def expression_closure(node: tuple, filters: Filters) -> Callable[[Mapping], object]:
    kind = node[0]
    if kind == "const":
        return lambda scope: node[1]
    if kind == "name":
        def look_up(scope):
            for key in node[1]:
                if not isinstance(scope, Mapping) or key not in scope:
                    raise TemplateError(f"unknown name {'.'.join(node[1])!r}")
                scope = scope[key]
            return scope
        return look_up
    if kind == "filter":
        change, inner = filters[node[1]], expression_closure(node[2], filters)
        return lambda scope: change(as_text(inner(scope)))
    parts = [expression_closure(part, filters) for part in node[1:]]
    if kind == "not":
        return lambda scope: not parts[0](scope)
    left, right = parts
    return {
        "==": lambda scope: left(scope) == right(scope),
        "!=": lambda scope: left(scope) != right(scope),
        "and": lambda scope: left(scope) and right(scope),
        "or": lambda scope: left(scope) or right(scope),
    }[kind]


def block_closure(nodes: list[tuple], filters: Filters) -> Callable[[dict, Output], None]:
    steps = [node_closure(node, filters) for node in nodes]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)
    return run


def node_closure(node: tuple, filters: Filters) -> Callable[[dict, Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda scope, out: out.write(node[1])
    if kind == "print":
        value = expression_closure(node[1], filters)
        return lambda scope, out: out.write(as_text(value(scope)))
    body = block_closure(node[-1], filters)
    if kind == "if":
        condition, then = expression_closure(node[1], filters), block_closure(node[2], filters)
        return lambda scope, out: (then if condition(scope) else body)(scope, out)
    if kind == "generation":
        def marked(scope: dict, out: Output) -> None:
            start = out.length
            body(scope, out)
            out.marks.append((start, out.length))
        return marked
    name, values = node[1], expression_closure(node[2], filters)

    def loop(scope: dict, out: Output) -> None:
        items = values(scope)
        for at, item in enumerate(items):
            place = {"first": at == 0, "last": at == len(items) - 1}
            body({**scope, name: item, "loop": place}, out)
    return loop


def compile_template(source: str, filters: Filters | None = None) -> Callable[[dict], tuple]:
    """A function from the template's variables to ``(text, marked ranges)``."""
    known = filters or {}
    body = block_closure(fold(parse_template(source, known), known), known)

    def render(variables: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(variables, out)
        return "".join(out.pieces), out.marks
    return render
