"""Turn conversations into training texts with a template, and mark what a model learns.

A template is text with expressions, loops and conditions::

    {% for turn in turns %}<s>[INST]{{ turn.role | escape }}[/INST]
    {% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}
    {% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}

What stands inside ``generation`` is learned.  Templates often come with a model from
elsewhere, so the language can do little: it reads the fields of the turns, compares, joins
and filters them.  There are no calls, and no names besides the turns and loop variables.

:func:`compile_template` parses a template once into a tree, works out whatever does not
depend on the turns, and builds one Python closure for each node that is left.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Strings that mark turns; :func:`escaped` keeps texts free of them.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = ("{% for turn in turns %}<s>[INST]{{ turn.role | escape }}[/INST]"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}")
#: Finds the turns that TEMPLATE writes.
TURN = r"<s>\[INST\](?P<role>.*?)\[/INST\](?P<text>.*?)</s>"

# A control string follows, or a backslash: one character that the escaped form changes.
_MARKED = re.compile(r"\\|(?=" + "|".join(map(re.escape, CONTROL)) + ").", re.DOTALL)


def escaped(text: str) -> str:
    """The text with a backslash after the first character of every control string, and every
    backslash doubled."""
    return _MARKED.sub(lambda found: found[0] + "\\", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escaped, "trim": str.strip, "upper": str.upper,
                                            "lower": str.lower}


class TemplateError(ValueError):
    """A template that cannot be compiled."""


# --- The tree.  Expressions: Constant, Field, Operation.  Statements: Constant, Show, Each, Choose, Learn.
class Constant(NamedTuple):
    value: Any


class Field(NamedTuple):
    path: tuple[str, ...]


class Operation(NamedTuple):
    name: str
    parts: tuple


class Show(NamedTuple):
    value: Any


class Each(NamedTuple):
    name: str
    values: Any
    body: list


class Choose(NamedTuple):
    test: Any
    then: list
    otherwise: list


class Learn(NamedTuple):
    body: list


OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: _text(a) + _text(b),
    "not": lambda a: not a} | {f"|{name}": (lambda f: lambda a: f(_text(a)))(f) for name, f in FILTERS.items()}

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:'([^']*)'|\"([^\"]*)\"|(\d+)|(\w+)|(==|!=|[+|.()]))")


def _text(value: Any) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Reads one expression: or, and, not, comparison, +, filters, from weak to strong."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:].strip()!r} in {source.strip()!r}")
            single, double, number, name, sign = found.groups()
            quoted = single if single is not None else double
            self.tokens.append(Constant(quoted) if quoted is not None else Constant(int(number)) if number
                               else name or sign)
            at = found.end()
        self.tokens.append(None)

    def read(self) -> Any:
        value = self.either()
        if self.tokens != [None]:
            raise TemplateError(f"unexpected {self.tokens[0]!r} in {self.source.strip()!r}")
        return value

    def took(self, *signs: str) -> str | None:
        return self.next() if self.tokens[0] in signs else None

    def next(self) -> Any:
        return self.tokens.pop(0) if len(self.tokens) > 1 else None

    def either(self) -> Any:
        value = self.both()
        while self.took("or"):
            value = Operation("or", (value, self.both()))
        return value

    def both(self) -> Any:
        value = self.negated()
        while self.took("and"):
            value = Operation("and", (value, self.negated()))
        return value

    def negated(self) -> Any:
        if self.took("not"):
            return Operation("not", (self.negated(),))
        value = self.joined()
        while sign := self.took("==", "!="):
            value = Operation(sign, (value, self.joined()))
        return value

    def joined(self) -> Any:
        value = self.filtered()
        while self.took("+"):
            value = Operation("+", (value, self.filtered()))
        return value

    def filtered(self) -> Any:
        value = self.single()
        while self.took("|"):
            name = self.next()
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = Operation(f"|{name}", (value,))
        return value

    def single(self) -> Any:
        if self.took("("):
            value = self.either()
            if not self.took(")"):
                raise TemplateError(f"missing ) in {self.source.strip()!r}")
            return value
        token = self.next()
        if isinstance(token, Constant):
            return token
        if not isinstance(token, str) or not token.isidentifier():
            raise TemplateError(f"a value is missing in {self.source.strip()!r}")
        path = [token]
        while self.took("."):
            path.append(self.next())
        if not all(isinstance(p, str) and p.isidentifier() for p in path):
            raise TemplateError(f"a field name is missing in {self.source.strip()!r}")
        return {"true": Constant(True), "false": Constant(False), "none": Constant(None)}.get(token) or Field(tuple(path))


def parse_template(source: str) -> list:
    """The statements of a template."""
    steps: list[tuple[str, str]] = []
    at = 0
    for tag in _TAGS.finditer(source):
        steps += [("text", source[at:tag.start()]), ("show", tag[1]) if tag[1] is not None else ("do", tag[2].strip())]
        at = tag.end()
    steps.append(("text", source[at:]))
    body, end = _statements(steps)
    if end:
        raise TemplateError(f"{end!r} without a beginning")
    return body


def _statements(steps: list[tuple[str, str]], *ends: str) -> tuple[list, str]:
    """Statements up to one of ``ends``, which is returned with them."""
    out: list = []
    while steps:
        kind, content = steps.pop(0)
        word, _, rest = content.partition(" ")
        if kind == "text":
            out.append(Constant(content))
        elif kind == "show":
            out.append(Show(_Expression(content).read()))
        elif word == "for":
            found = re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.DOTALL)
            if not found:
                raise TemplateError(f"cannot read {content!r}")
            out.append(Each(found[1], _Expression(found[2]).read(), _statements(steps, "endfor")[0]))
        elif word == "if":
            out.append(_condition(steps, rest))
        elif word == "generation":
            out.append(Learn(_statements(steps, "endgeneration")[0]))
        elif word in ends or not ends:
            return out, content
        else:
            raise TemplateError(f"{content!r} where {' or '.join(ends)} was expected")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return out, ""


def _condition(steps: list[tuple[str, str]], test: str) -> Choose:
    then, end = _statements(steps, "elif", "else", "endif")
    otherwise: list = []
    if end.startswith("elif"):
        otherwise = [_condition(steps, end[4:])]
    elif end == "else":
        otherwise = _statements(steps, "endif")[0]
    return Choose(_Expression(test).read(), then, otherwise)


def fold(node: Any) -> Any:
    """The same expression with everything worked out that does not depend on the turns."""
    if not isinstance(node, Operation):
        return node
    parts = tuple(map(fold, node.parts))
    if node.name in ("and", "or") and isinstance(parts[0], Constant):
        return parts[1] if bool(parts[0].value) == (node.name == "and") else parts[0]
    if node.name in OPERATIONS and all(isinstance(p, Constant) for p in parts):
        return Constant(OPERATIONS[node.name](*(p.value for p in parts)))
    return Operation(node.name, parts)


def fold_statements(body: list) -> list:
    """The same statements without decided conditions, and with neighbouring texts as one."""
    out: list = []

    def add(node: Any) -> None:
        if isinstance(node, Constant) and out and isinstance(out[-1], Constant):
            out[-1] = Constant(out[-1].value + node.value)
        elif node != Constant(""):
            out.append(node)

    for node in body:
        if isinstance(node, Show):
            value = fold(node.value)
            add(Constant(_text(value.value)) if isinstance(value, Constant) else Show(value))
        elif isinstance(node, Choose):
            test = fold(node.test)
            if isinstance(test, Constant):
                for inner in fold_statements(node.then if test.value else node.otherwise):
                    add(inner)
            else:
                add(Choose(test, fold_statements(node.then), fold_statements(node.otherwise)))
        elif isinstance(node, Each):
            add(Each(node.name, fold(node.values), fold_statements(node.body)))
        elif isinstance(node, Learn):
            add(Learn(fold_statements(node.body)))
        else:
            add(node)
    return out


class Output:
    """The text written so far, and which parts of it are learned."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.learned: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def _value(node: Any) -> Callable[[dict], Any]:
    """A function that works out an expression from the variables."""
    if isinstance(node, Constant):
        return lambda known: node.value
    if isinstance(node, Field):
        first, *rest = node.path

        def field(known: dict) -> Any:
            value = known.get(first)
            for name in rest:
                value = value.get(name) if isinstance(value, dict) else None
            return value
        return field
    parts = [_value(p) for p in node.parts]
    if node.name == "and":
        return lambda known: parts[0](known) and parts[1](known)
    if node.name == "or":
        return lambda known: parts[0](known) or parts[1](known)
    apply = OPERATIONS[node.name]
    return lambda known: apply(*[p(known) for p in parts])


def _action(body: list) -> Callable[[dict, Output], None]:
    """A function that writes statements."""
    steps = [_step(node) for node in body]

    def act(known: dict, out: Output) -> None:
        for step in steps:
            step(known, out)
    return act


def _step(node: Any) -> Callable[[dict, Output], None]:
    if isinstance(node, Constant):
        return lambda known, out: out.write(node.value)
    if isinstance(node, Show):
        shown = _value(node.value)
        return lambda known, out: out.write(_text(shown(known)))
    if isinstance(node, Choose):
        test, then, otherwise = _value(node.test), _action(node.then), _action(node.otherwise)
        return lambda known, out: (then if test(known) else otherwise)(known, out)
    body = _action(node.body)
    if isinstance(node, Learn):
        def learn(known: dict, out: Output) -> None:
            start = out.size
            body(known, out)
            out.learned.append((start, out.size))
        return learn
    values = _value(node.values)

    def each(known: dict, out: Output) -> None:
        rows = values(known)
        rows = rows if isinstance(rows, list) else []
        for i, row in enumerate(rows):
            loop = {"index": i + 1, "first": i == 0, "last": i == len(rows) - 1}
            body(known | {node.name: row, "loop": loop}, out)
    return each


def compile_template(source: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function that writes a conversation and returns its text and the learned spans, start
    and end in characters.  Fields that a turn lacks are empty."""
    write = _action(fold_statements(parse_template(source)))

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write({"turns": turns}, out)
        return "".join(out.parts), out.learned
    return render


# --- On tables.
def format_conversations(turns: DataFrame, template: str = TEMPLATE, id_col: str = "conv_id", order: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its id, ``formatted``, and ``learned``, the spans of
    ``formatted`` under the loss mask.

    Turns follow each other by ``order``, null first; those with equal numbers by role, then
    text, so that reruns agree.  Repeated rows are repeated turns.  A null role or text is
    empty.  Rows without an id form one conversation.  A conversation becomes one text and has
    to fit into a task.
    """
    compile_template(template)  # an error in the template shows here, not in a task
    kind = turns.schema[id_col].dataType.simpleString()
    turn = F.struct(F.col(order).alias("order"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    grouped = (turns.select(F.col(id_col).alias("id"), turn.alias("turn")).groupBy("id")
               .agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            texts, spans = [], []
            for conversation in batch.column(1):
                written, learned = render(conversation.as_py())
                texts.append(written)
                spans.append([{"start": a, "end": b} for a, b in learned])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(texts, pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "formatted", "learned"])

    return (grouped.mapInArrow(run, f"id {kind}, formatted string, learned array<struct<start:bigint,end:bigint>>")
            .withColumnRenamed("id", id_col))


def read_conversations(formatted: DataFrame, turn: str = TURN) -> DataFrame:
    """Read texts of :func:`format_conversations` back: adds ``turns``, role and text of every
    turn that the pattern ``turn`` finds, and ``learned_text``, all that a model learns."""
    names = [c for c in formatted.columns if c not in ("turns", "learned_text")]
    said = StructType().add("role", "string").add("text", "string")
    schema = StructType(formatted.select(names).schema.fields).add("turns", ArrayType(said)).add("learned_text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(turn, re.DOTALL)
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()):
                turns.append([{"role": unescaped(m["role"]), "text": unescaped(m["text"])} for m in find.finditer(text)])
                learned.append("".join(unescaped(text[s["start"]:s["end"]]) for s in spans))
            yield pa.RecordBatch.from_arrays([
                *[batch.column(n) for n in names],
                pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(learned, pa.string())], [*names, "turns", "learned_text"])

    return formatted.select(names).mapInArrow(run, schema)
