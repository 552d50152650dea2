"""Renders conversations through a small, sandboxed template language.

A template describes one turn. It is parsed into a tree once per worker, constant parts are folded
together, and the rest becomes a chain of Python closures; nothing in a template can reach Python
objects. Conversations stream through tasks turn by turn in order, so one of any length fits.

The language has text, ``{{ expression }}`` and two blocks: ``{% if a == b %}...{% else %}...
{% endif %}`` and ``{% generation %}...{% endgeneration %}``, which marks the text a model is
trained to produce. Expressions are the fields ``role`` and ``text`` or a quoted string, followed
by any of the filters ``escape``, ``upper``, ``lower`` and ``trim``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_TEMPLATE = ("<|{{ role | escape }}|>\n"
                 "{% if role == 'assistant' %}"
                 "{% generation %}{{ text | escape }}{% endgeneration %}"
                 "{% else %}{{ text | escape }}{% endif %}<|end|>\n")

# One turn of TURN_TEMPLATE: no marker can begin inside an escaped role or text.
_TURN = re.compile(r"<\|((?:[^\\|<\[]|\\.)*)\|>\n((?:[^\\|<\[]|\\.)*)<\|end\|>\n", re.DOTALL)

Spans = list[tuple[int, int]]
Render = Callable[[dict[str, str], list[str], Spans], None]


def escape(text: str) -> str:
    """Puts a backslash before every sign that can begin a control string."""
    return re.sub(r"[\\|<\[]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


_FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "upper": str.upper, "lower": str.lower, "trim": str.strip}


class TemplateError(ValueError):
    """The template is not in the language."""


def _expression(source: str) -> tuple:
    """('text', value) for what is constant, else ('field', name, filters)."""
    first, *filters = (part.strip() for part in re.split(r"\|(?=(?:[^']*'[^']*')*[^']*$)", source))
    if unknown := [name for name in filters if name not in _FILTERS]:
        raise TemplateError(f"unknown filter: {unknown[0]}")
    if re.fullmatch(r"'[^']*'", first):
        return "text", reduce(lambda value, name: _FILTERS[name](value), filters, first[1:-1])
    if first in ("role", "text"):
        return "field", first, filters
    raise TemplateError(f"not an expression: {source.strip()}")


def parse(template: str) -> list[tuple]:
    """The template's syntax tree, with constants folded."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL)
    at = 0

    def add(nodes: list[tuple], node: tuple) -> None:
        if node[0] == "text" and nodes and nodes[-1][0] == "text":
            node = ("text", nodes.pop()[1] + node[1])
        if node != ("text", ""):
            nodes.append(node)

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nonlocal at
        nodes: list[tuple] = []
        while at < len(parts):
            part, at = parts[at], at + 1
            if part.startswith("{%"):
                tag = part[2:-2].strip()
                if tag in ends:
                    return nodes, tag
                if tag == "generation":
                    node = ("generation", block(("endgeneration",))[0])
                elif test := re.fullmatch(r"if\s+(.+?)\s*==\s*(.+)", tag, re.DOTALL):
                    sides = tuple(map(_expression, test.groups()))
                    then, end = block(("else", "endif"))
                    other = block(("endif",))[0] if end == "else" else []
                    if all(side[0] == "text" for side in sides):
                        for node in then if sides[0] == sides[1] else other:
                            add(nodes, node)
                        continue
                    node = ("if", *sides, then, other)
                else:
                    raise TemplateError(f"unknown or misplaced tag: {tag}")
            else:
                node = _expression(part[2:-2]) if part.startswith("{{") else ("text", part)
            add(nodes, node)
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    return block(())[0]


def _value(node: tuple) -> Callable[[dict[str, str]], str]:
    if node[0] == "text":
        return lambda turn: node[1]
    name, filters = node[1], [_FILTERS[f] for f in node[2]]
    return lambda turn: reduce(lambda value, change: change(value), filters, turn[name])


def _closure(nodes: list[tuple]) -> Render:
    steps: list[Render] = []
    for node in nodes:
        if node[0] == "generation":
            def step(turn, out, spans, inner=_closure(node[1])):
                start = sum(map(len, out))
                inner(turn, out, spans)
                spans.append((start, sum(map(len, out))))
        elif node[0] == "if":
            def step(turn, out, spans, left=_value(node[1]), right=_value(node[2]),
                     then=_closure(node[3]), other=_closure(node[4])):
                (then if left(turn) == right(turn) else other)(turn, out, spans)
        else:
            def step(turn, out, spans, value=_value(node)):
                out.append(value(turn))
        steps.append(step)

    def render(turn: dict[str, str], out: list[str], spans: Spans) -> None:
        for step in steps:
            step(turn, out, spans)
    return render


@lru_cache(maxsize=16)
def compile_template(template: str) -> Callable[[str, str], tuple[str, Spans]]:
    """A function from a turn's role and text to its output and the generated spans in it."""
    render = _closure(parse(template))

    def turn(role: str, text: str) -> tuple[str, Spans]:
        out: list[str] = []
        spans: Spans = []
        render({"role": role, "text": text}, out, spans)
        return "".join(out), spans
    return turn


def _in_order(conversations: DataFrame) -> DataFrame:
    """Whole conversations per task, turns in order; equal turn numbers by role, then text."""
    fields = [F.col("conv_id").cast("long"), F.col("turn").cast("long"),
              F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
              F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")]
    return conversations.select(*fields).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")


def format_turns(conversations: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Every turn's formatted text and the spans a model is trained on, in characters of it.

    A conversation's training text is its turns' texts in order. Null roles and texts are empty.
    """
    compile_template(template)  # a wrong template fails here rather than in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            done = [render(role.as_py(), text.as_py())
                    for role, text in zip(batch.column("role"), batch.column("text"))]
            spans = [[{"start": a, "end": b} for a, b in own] for _, own in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array([o for o, _ in done]),
                 pa.array(spans, type=pa.list_(pa.struct([("start", pa.int64()),
                                                          ("end", pa.int64())])))],
                names=["conv_id", "turn", "formatted", "trained"])

    return _in_order(conversations).mapInArrow(
        run, "conv_id long, turn long, formatted string, "
             "trained array<struct<start: long, end: long>>")


def read_back(formatted: str) -> tuple[str, str]:
    """The role and text of one turn that TURN_TEMPLATE formatted."""
    turn = _TURN.fullmatch(formatted)
    if not turn:
        raise ValueError("not one formatted turn")
    return unescape(turn[1]), unescape(turn[2])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What format_turns made, read back and summed up per conversation.

    turns_sha256 covers role, line break, text, line break of every turn; loss_sha256 all text
    that a model is trained on, unescaped. ``turns`` must come straight from format_turns: its
    tasks hold whole conversations in order, and only running digests are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def summary():
            n, all_turns, chars, loss, length = current[1:]
            return current[0], n, all_turns.hexdigest(), chars, loss.hexdigest(), length

        rows: list[tuple] = []
        for batch in batches:
            for conv_id, formatted, trained in zip(
                    batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist(),
                    batch.column("trained").to_pylist()):
                if current is None or current[0] != conv_id:
                    rows += [summary()] if current else []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_back(formatted)
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                for span in trained:
                    own = unescape(formatted[span["start"]:span["end"]])
                    current[3] += len(own)
                    current[4].update(own.encode())
                current[5] += len(formatted)
            yield _digest_batch(rows)
            rows = []
        if current:
            yield _digest_batch([summary()])

    return turns.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, "
                                 "loss_chars long, loss_sha256 string, formatted_chars long")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=t) for c, t in zip(columns, types)],
        names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
               "formatted_chars"])
