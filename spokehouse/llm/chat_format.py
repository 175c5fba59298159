"""Bring conversations of many layouts into one, and write them as training text with a loss mask.

Records name their parts in different ways: a prompt and its completion, an instruction with an input,
a list of messages. Which nested fields a record fills is its fingerprint, and the fingerprint selects
the declared layout that tells where the turns are. A new source needs a layout, not code.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


@dataclass(frozen=True)
class Said:
    """One turn, from one field or from several joined by blank lines."""

    role: str
    fields: tuple[str, ...]


@dataclass(frozen=True)
class Listed:
    """All turns, from a list of structs. ``roles`` renames roles; others stay as they are."""

    field: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class Layout:
    """Where the turns of a kind of record are. Records may lack the ``optional`` fields."""

    name: str
    turns: tuple[Said | Listed, ...]
    optional: frozenset[str] = frozenset()

    def paths(self) -> set[str]:
        found: set[str] = set()
        for t in self.turns:
            found |= set(t.fields) if isinstance(t, Said) else {t.field, f"{t.field}[].{t.role}", f"{t.field}[].{t.text}"}
        return found

    def fingerprints(self) -> Iterator[str]:
        """One per choice of optional fields. The parts of a list are always optional: it may be empty or hold NULLs."""
        free = sorted(self.optional | {p for p in self.paths() if "[]" in p})
        for size in range(len(free) + 1):
            for lacking in combinations(free, size):
                yield hashlib.md5("\n".join(sorted(self.paths().difference(lacking))).encode()).hexdigest()


LAYOUTS = (
    Layout("messages", (Listed("messages", "role", "content"),)),
    Layout("conversations", (Listed("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),)),
    Layout("instruction", (Said("system", ("system",)), Said("user", ("instruction", "input")), Said("assistant", ("output",))), frozenset({"system", "input"})),
    Layout("prompt", (Said("user", ("prompt",)), Said("assistant", ("completion",)))),
    Layout("question", (Said("user", ("question",)), Said("assistant", ("answer",)))),
)


def field_paths(schema: DataType, prefix: str = "") -> Iterator[str]:
    """Paths of all nested fields, such as ``meta.source`` and ``messages[].role``."""
    if isinstance(schema, ArrayType):
        yield from field_paths(schema.elementType, f"{prefix}[]")
    elif isinstance(schema, StructType):
        for f in schema.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            yield path
            yield from field_paths(f.dataType, path)


def _filled(value: Column, steps: list[str]) -> Column:
    """Whether there is a value at the end of a path. A step through a list asks for one in any of its elements."""
    if not steps:
        return value.isNotNull()
    name, *rest = steps
    if name == "[]":
        return F.coalesce(F.exists(value, lambda x: _filled(x, rest)), F.lit(False))
    return _filled(value.getField(name), rest)


def fingerprint(record: Column, schema: StructType, known: set[str]) -> Column:
    """MD5 of the sorted paths, out of the ``known`` ones, at which a record has a value."""
    paths = sorted(known.intersection(field_paths(schema)))
    filled = [F.when(_filled(record, re.findall(r"\[\]|[^.\[\]]+", p)), p) for p in paths]
    return F.md5(F.concat_ws("\n", *filled))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _said(record: Column, turn: Said, present: set[str]) -> Column:
    """A turn of one or more fields, NULL if all of them are. Of several fields, empty ones are left out."""
    fields = [record.getField(f).cast("string") for f in turn.fields if f in present]
    said = fields[0] if len(turn.fields) == 1 and fields else F.concat_ws("\n\n", *(F.nullif(f, F.lit("")) for f in fields))
    return F.when(reduce(Column.__or__, [f.isNotNull() for f in fields], F.lit(False)), _turn(F.lit(turn.role), said))


def _turns(record: Column, layout: Layout, present: set[str]) -> Column:
    """The turns of a record in the given layout. ``present`` are the paths that the schema of the records has."""
    if isinstance(layout.turns[0], Listed):
        (listed,) = layout.turns

        def canonical(x: Column) -> Column:
            role, text = (x.getField(f).cast("string") if f"{listed.field}[].{f}" in present else F.lit(None).cast("string") for f in (listed.role, listed.text))
            for old, new in listed.roles:
                role = F.when(role == old, new).otherwise(role)
            return _turn(role, text)

        return F.transform(record.getField(listed.field), canonical)
    return F.filter(F.array(*(_said(record, t, present) for t in layout.turns)), lambda t: t.isNotNull())


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout``, the name of the record's layout, and ``turns``, an array of (role, text).

    ``record`` is a struct column, such as one gets from JSON records in several layouts. Fields that no layout names
    don't matter. A record that fits no layout has NULL in both columns; no row is dropped. NULL roles and texts become
    empty ones. Other columns stay, but for those named ``layout`` and ``turns``, which are replaced.
    """
    schema = records.schema[record].dataType
    present = set(field_paths(schema))
    known = {p for x in layouts for p in x.paths()}
    names = F.create_map(*(F.lit(v) for x in layouts for f in x.fingerprints() for v in (f, x.name)))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for x in layouts:
        if {p for p in x.paths() - x.optional if "[]" not in p} <= present:
            turns = F.when(F.col("layout") == x.name, _turns(F.col(record), x, present)).otherwise(turns)
    return records.withColumn("layout", F.try_element_at(names, fingerprint(F.col(record), schema, known))).withColumn("turns", turns)


def gather_turns(rows: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """Conversations from a table with a row per turn: ``key`` and ``messages``, an array of (role, content).

    Turns are in the order of ``order``, NULL last, then of role and text; repeated rows count as often as they occur.
    A conversation ends up in one row, so it has to fit in memory.
    """
    place = F.struct(F.col(order).isNull().alias("last"), F.col(order).alias("place"), F.col(role).alias("role"), F.col(text).alias("content"))
    held = rows.groupBy(key).agg(F.sort_array(F.collect_list(place)).alias("messages"))
    return held.withColumn("messages", F.transform("messages", lambda m: F.struct(m.role.alias("role"), m.content.alias("content"))))


@dataclass(frozen=True)
class Template:
    """Every turn is written as ``start`` role ``then`` text ``end``. Only texts of ``learned`` roles count in the loss.

    Texts that hold one of these control strings get a backslash after its first character. The strings must have two
    characters or more, none a backslash, and must not overlap.
    """

    start: str = "[INST]"
    then: str = "[/INST]"
    end: str = "</s>"
    learned: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        controls = "|".join(rf"(?:{re.escape(c[0])}(?=\\*{re.escape(c[1:])}))" for c in (self.start, self.then, self.end))
        return F.regexp_replace(text, controls, r"$0\\")

    def unescape(self, text: Column) -> Column:
        controls = "|".join(rf"(?:(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])}))" for c in (self.start, self.then, self.end))
        return F.regexp_replace(text, controls, "")


def format_turns(turns: Column, template: Template = Template()) -> Column:
    """The written conversation as segments, an array of (text, learned); their texts in a row are the whole text."""

    def written(t: Column) -> Column:
        head = F.concat(F.lit(template.start), template.escape(t.role), F.lit(template.then))
        parts = ((head, F.lit(False)), (template.escape(t.text), t.role.isin(*template.learned)), (F.lit(template.end), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), learned.alias("learned")) for text, learned in parts))

    return F.flatten(F.transform(turns, written))


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text that counts in the loss, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learned), lambda s: template.unescape(s.text)), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns, (role, text), of a conversation written by ``format_turns``."""
    written = F.filter(F.split(text, re.escape(template.end)), lambda t: t != "")

    def turn(t: Column) -> Column:
        role_end = F.instr(t, template.then)
        role = F.substring(t, F.lit(len(template.start) + 1), role_end - len(template.start) - 1)
        said = F.substring(t, role_end + len(template.then), F.length(t))
        return F.struct(template.unescape(role).alias("role"), template.unescape(said).alias("text"))

    return F.transform(written, turn)
