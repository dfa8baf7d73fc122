"""Compiles chat templates to Python closures.

The language has text, ``{{ value | filter }}`` and the tags ``for .. in``, ``if``, ``else``,
``generation`` and their ends. Values are strings in quotes, names and their fields, joined by
``+`` and compared by ``==`` or ``!=``. There are no calls and no attributes of Python objects, so
a template can reach nothing but the rows it is given.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

TAG = re.compile(r"\{%\s*(.*?)\s*%\}|\{\{\s*(.*?)\s*\}\}", re.S)
TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([A-Za-z_][\w.]*)|(==|!=|\+|\|))""")

#: Strings that a model or this template treats as control tokens.
CONTROL = re.compile(r"\\|<(?=\||/?s>)|\[(?=/?INST\])")


def escape(text: str) -> str:
    """Breaks every control string with a backslash after its first character; reversible."""
    return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class Output:
    """Rendered text and the spans of it that a model should learn to generate."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


Value = Callable[[dict], str]
Step = Callable[[dict, Output], None]


def _constant(node: tuple) -> bool:
    return node[0] == "text"


def _fold(node: tuple) -> tuple:
    """The node with its constant parts worked out."""
    if node[0] == "filter" and _constant(node[2]):
        return ("text", FILTERS[node[1]](node[2][1]))
    if node[0] == "+" and _constant(node[1]) and _constant(node[2]):
        return ("text", node[1][1] + node[2][1])
    return node


def parse_value(source: str) -> tuple:
    """The syntax tree of an expression, constants folded."""
    tokens, at = [], 0
    while source[at:].strip():
        if not (m := TOKEN.match(source, at)):
            raise ValueError(f"unexpected {source[at:]!r} in a template")
        tokens.append(m)
        at = m.end()

    def operand() -> tuple:
        if not tokens or tokens[0][3]:
            raise ValueError(f"a value is missing in {source!r}")
        m = tokens.pop(0)
        node = ("text", m[1][1:-1]) if m[1] else ("name", *m[2].split("."))
        while tokens and tokens[0][3] == "|":
            tokens.pop(0)
            name = tokens.pop(0)[2] if tokens else None
            if name not in FILTERS:
                raise ValueError(f"unknown filter {name!r}")
            node = _fold(("filter", name, node))
        return node

    def joined() -> tuple:
        node = operand()
        while tokens and tokens[0][3] == "+":
            tokens.pop(0)
            node = _fold(("+", node, operand()))
        return node

    tree = joined()
    if tokens and tokens[0][3] in ("==", "!="):
        tree = (tokens.pop(0)[3], tree, joined())
    if tokens:
        raise ValueError(f"unexpected {tokens[0][0]!r} in {source!r}")
    return tree


def parse(template: str) -> list[tuple]:
    """The syntax tree: a list of text, output and block nodes, neighbouring constants merged."""
    root: list[tuple] = []
    stack: list[tuple[str, list]] = [("", root)]

    def add(node: tuple) -> None:
        here = stack[-1][1]
        if _constant(node) and here and _constant(here[-1]):
            here[-1] = ("text", here[-1][1] + node[1])
        elif node != ("text", ""):
            here.append(node)

    at = 0
    for m in TAG.finditer(template):
        add(("text", template[at : m.start()]))
        at = m.end()
        if m[2] is not None:
            add(parse_value(m[2]))
            continue
        word, _, rest = m[1].partition(" ")
        if word == "for" and (loop := re.fullmatch(r"(\w+) in (\w+)", rest)):
            body: list = []
            add(("for", loop[1], loop[2], body))
            stack.append(("endfor", body))
        elif word == "if":
            yes, no = [], []
            add(("if", parse_value(rest), yes, no))
            stack.append(("endif", yes))
        elif word == "else" and stack[-1][0] == "endif":
            stack.pop()
            stack.append(("endif", stack[-1][1][-1][3]))
        elif word == "generation":
            body = []
            add(("generation", body))
            stack.append(("endgeneration", body))
        elif word == stack[-1][0]:
            stack.pop()
        else:
            raise ValueError(f"unexpected tag {m[1]!r}")
    add(("text", template[at:]))
    if len(stack) > 1:
        raise ValueError(f"{stack[-1][0]} is missing")
    return root


def _value(node: tuple) -> Value:
    kind = node[0]
    if kind == "text":
        return lambda names, text=node[1]: text
    if kind == "name" and len(node) == 2:
        return lambda names, name=node[1]: names[name]
    if kind == "name":
        return lambda names, name=node[1], field=node[2]: names[name][field] or ""
    if kind == "filter":
        return lambda names, f=FILTERS[node[1]], inner=_value(node[2]): f(inner(names))
    left, right = _value(node[1]), _value(node[2])
    if kind == "+":
        return lambda names: left(names) + right(names)
    return lambda names, same=kind == "==": (left(names) == right(names)) is same


def _steps(nodes: list[tuple]) -> Step:
    steps = [_step(n) for n in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _step(node: tuple) -> Step:
    if node[0] == "for":
        body = _steps(node[3])

        def loop(names: dict, out: Output) -> None:
            for item in names[node[2]]:
                body(names | {node[1]: item}, out)

        return loop
    if node[0] == "if":
        test, yes, no = _value(node[1]), _steps(node[2]), _steps(node[3])
        return lambda names, out: (yes if test(names) else no)(names, out)
    if node[0] == "generation":
        inner = _steps(node[1])

        def marked(names: dict, out: Output) -> None:
            start = out.size
            inner(names, out)
            out.spans.append((start, out.size))

        return marked
    value = _value(node)
    return lambda names, out: out.write(value(names))


def compile_template(template: str) -> Callable[[Iterable[dict], Output], None]:
    """A function that renders messages, an iterable of dicts, into an output."""
    run = _steps(parse(template))
    return lambda messages, out: run({"messages": messages}, out)
