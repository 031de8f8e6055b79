"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation has the roles ``(s?(ua)+)?``: perhaps a system turn, then
user and assistant by turns. The cheapest edits that make it so are found by
interval parsing. A span of rows has a cell for each fragment of the grammar,
named by the places (p, q) where it begins and ends:

    0 nothing yet    1 after system    2 after user    3 after assistant

Its rules are (p, q) -> (p, r) (r, q) for any place r between, and for single
rows the four edits. A cell holds the least (cost, audit), and is closed under
insertion: rows may be inserted at both ends of every span. Spans are joined
in pairs, so their length doubles from level to level. As any fragment can be
split at any row, one split of each span is enough.

Long conversations are cut into parts of ``PART_TURNS`` turns. Tasks parse the parts on
their own, then join the cells of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from corvid.llm.storage import stored

#: Turn numbers whose rows are handled together.
PART_TURNS = 256

_BLANKS = " \t\n\x0b\x0c\r"
_USER, _ASSISTANT = [(0, 2), (1, 2), (3, 2)], [(2, 3)]
_FRAGMENTS = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (3, 3)]
#: Edits as letters in the order of their names' initials: delete, insert, keep, change the role.
#: Insertions and changes have one letter for a user turn and the next one for an assistant turn.
#: A report shows them all by their initials.
_LETTERS, _INITIALS = "JS", "IR"

Cell = dict[tuple[int, int], tuple[int, str]]


def _add(cell: Cell, fragments: list[tuple[int, int]], cost: int, audit: str) -> None:
    for f in fragments:
        cell[f] = min(cell.get(f, (cost, audit)), (cost, audit))


def _join(left: Cell, right: Cell) -> Cell:
    """The least cost, and then the first audit, of every fragment over two spans in a row.

    Audits of one span and equal cost never begin with each other, so joining
    the first audits gives the first joined audit.
    """
    cell: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            other = right.get((r, q))
            if other:
                found = (cost + other[0], audit + other[1])
                if (p, q) not in cell or found < cell[p, q]:
                    cell[p, q] = found
    return cell


def _insertions() -> Cell:
    one: Cell = {}
    _add(one, [(p, p) for p in range(4)], 0, "")
    _add(one, _USER, 2, "I")
    _add(one, _ASSISTANT, 2, "J")
    return _join(one, one)


_INSERTED = _insertions()


@lru_cache(maxsize=100_000)
def _few_rows(kinds: str) -> Cell:
    if len(kinds) > 1:
        return _join(_few_rows(kinds[: len(kinds) // 2]), _few_rows(kinds[len(kinds) // 2 :]))
    cell: Cell = {}
    _add(cell, [(p, p) for p in range(4)], 3, "D")
    if kinds not in "bd":
        cut_off = int(kinds.isupper())
        _add(cell, {"s": [(0, 1)], "u": _USER, "a": _ASSISTANT}.get(kinds.lower(), []), cut_off, "K")
        _add(cell, _USER, 2 + cut_off, "R")
        _add(cell, _ASSISTANT, 2 + cut_off, "S")
    return _join(_join(_INSERTED, cell), _INSERTED)


def _joined(cells: list[Cell]) -> Cell:
    while len(cells) > 1:
        cells = [_join(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def parse(kinds: str) -> Cell:
    """The cell of a span of rows, one letter each.

    ``b`` and ``d`` stand for blank and duplicate rows, which must go; ``s``,
    ``u``, ``a`` and ``o`` for rows by the initial of their role, ``o`` being any
    other; these are in upper case where the text is cut off.
    """
    return _joined([_few_rows(kinds[i : i + 8]) for i in range(0, len(kinds), 8)])


def cheapest(cells: list[Cell]) -> tuple[int, str]:
    """Cost and edits of the whole conversation whose parts have these cells."""
    whole = _joined(cells)
    return min(whole[end] for end in [(0, 0), (0, 3)] if end in whole)


@dataclass(frozen=True)
class Repaired:
    """``report`` has a row per conversation, ``parts`` its repaired turns in order of ``part``."""

    report: DataFrame
    parts: DataFrame

    def turns(self) -> DataFrame:
        """``conv_id, part, position, role, text``: the repaired turns as rows."""
        return self.parts.select("conv_id", "part", F.posexplode("turns").alias("position", "turn")).select(
            "conv_id", "part", "position", "turn.role", "turn.text"
        )


def _same(left: str, right: str, *names: str) -> Column:
    """Join condition on columns of two aliased tables, null being equal to null."""
    return reduce(Column.__and__, [F.col(f"{left}.{n}").eqNullSafe(F.col(f"{right}.{n}")) for n in names])


def repair(conversations: DataFrame) -> Repaired:
    """The cheapest repair of each conversation in ``conversations`` (conv_id, turn, role, text).

    Rows are taken by turn, those without one first, and by role and text within
    a turn. The first fault of a row counts: blank text, role and text seen
    earlier in the conversation, or a text that doesn't end in ``.``, ``!`` or ``?``.
    Keeping a row costs 0, another role (user or assistant) 2, deletion 3, an
    inserted empty turn 2, and a kept row that is cut off 1. Blank and repeated
    rows are always deleted. Null roles and texts count as one space, and a null
    conv_id as a conversation of its own. An empty table gives empty results.

    ``report``: conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal (neighbours whose roles don't
    follow each other), cost and audit (initials of the edits in order).
    """
    trimmed = F.rtrim("text", F.lit(_BLANKS))
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62))).cast("long")
    rows = (
        conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
        .withColumn("part", part)
        .withColumn("same", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
        .withColumn("blank", trimmed == "")
        .withColumn("cut_off", ~F.right(trimmed, F.lit(1)).isin(".", "!", "?"))
    )
    rank = F.coalesce("turn", F.lit(-(1 << 63)))
    first = rows.groupBy("conv_id", "same").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.alias("r").join(first.alias("f"), _same("r", "f", "conv_id", "same"), "left")
    later = F.coalesce(rank > F.col("first"), F.lit(False)).alias("later")
    row = F.struct("turn", "role", "text", "r.same", "blank", "cut_off", later)
    parts = rows.groupBy("r.conv_id", "part").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    initial = lambda r: F.when(r.role.rlike("^[sua]"), F.left(r.role, F.lit(1))).otherwise("o")
    fault = lambda r, i: (
        F.when(r.blank, "b")
        .when(r.later | F.coalesce(F.get("rows", i - 1).same == r.same, F.lit(False)), "d")
        .when(r.cut_off, F.upper(initial(r)))
        .otherwise(initial(r))
    )
    turns = F.array_compact(F.array_distinct("rows.turn"))
    parts = stored(
        parts.select(
            "conv_id",
            "part",
            F.array_join(F.transform("rows", fault), "").alias("kinds"),
            F.array_join(F.transform("rows", initial), "").alias("initials"),
            F.size(turns).alias("numbers"),
            F.array_min(turns).alias("lowest"),
            F.array_max(turns).alias("highest"),
            F.transform("rows", lambda r: F.struct(r.role.alias("role"), r.text.alias("text"))).alias("rows"),
        ),
        "conversation-parts",
    )

    cells = parts.drop("rows").mapInArrow(_parse_parts, parts.drop("rows").schema.add("costs", ArrayType(LongType())).add("audits", ArrayType(StringType())))
    listed = F.sort_array(F.collect_list(F.struct("part", "kinds", "initials", "costs", "audits")))
    whole = cells.groupBy("conv_id").agg(
        listed.alias("parts"),
        F.coalesce(F.max("highest") - F.min("lowest") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
    )
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    kinds, initials = F.array_join("parts.kinds", ""), F.array_join("parts.initials", "")
    whole = whole.select(
        "conv_id",
        "gaps",
        count(kinds, "b").alias("blank"),
        count(kinds, "d").alias("duplicate"),
        count(kinds, "[A-Z]").alias("truncated"),
        (F.length(initials) - 1 - count(initials, "[sa](?=u)|u(?=a)")).cast("long").alias("illegal"),
        F.col("parts.part").alias("part"),
        F.transform("parts", lambda p: F.length(p.kinds)).alias("sizes"),
        F.col("parts.costs").alias("costs"),
        F.col("parts.audits").alias("audits"),
    )
    schema = whole.drop("sizes", "costs", "audits").schema.add("edits", ArrayType(StringType())).add("cost", "long")
    whole = stored(whole.mapInArrow(_choose_edits, schema), "conversation-edits")
    audit = F.translate(F.array_join("edits", ""), _LETTERS, _INITIALS).alias("audit")
    report = whole.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit)

    edits = whole.select("conv_id", F.explode(F.arrays_zip("part", "edits")).alias("e")).select("conv_id", "e.part", "e.edits")
    both = parts.alias("p").join(edits.alias("e"), _same("p", "e", "conv_id", "part"))
    both = both.select("p.conv_id", "p.part", "p.rows", "e.edits")
    schema = both.select("conv_id", "part", F.col("rows").alias("turns")).schema
    return Repaired(report, both.mapInArrow(_apply_edits, schema))


def _parse_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        cells = [parse(kinds) for kinds in rows.column("kinds").to_pylist()]
        found = [[cell.get(f, (None, None)) for f in _FRAGMENTS] for cell in cells]
        costs = pa.array([[cost for cost, _ in f] for f in found], pa.list_(pa.int64()))
        audits = pa.array([[audit for _, audit in f] for f in found], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*rows.columns, costs, audits], [*rows.schema.names, "costs", "audits"])


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every part, from those of the whole conversation; insertions go with the row before them."""
    for rows in batches:
        chosen, costs = [], []
        for sizes, *parts in zip(*(rows.column(c).to_pylist() for c in ("sizes", "costs", "audits"))):
            cells = [{f: (c, a) for f, c, a in zip(_FRAGMENTS, *part) if c is not None} for part in zip(*parts)]
            cost, audit = cheapest(cells)
            edits, at = [], 0
            for size in sizes[:-1]:
                start = at
                while size or audit[at : at + 1] in ("I", "J"):
                    size -= audit[at] not in "IJ"
                    at += 1
                edits.append(audit[start:at])
            chosen.append([*edits, audit[at:]])
            costs.append(cost)
        kept = rows.drop_columns(["sizes", "costs", "audits"])
        columns = [*kept.columns, pa.array(chosen, pa.list_(pa.string())), pa.array(costs, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "edits", "cost"])


def edited(rows: list[dict], edits: str) -> list[dict]:
    """``rows`` (role, text) after ``edits``."""
    found, left = [], iter(rows)
    for edit in edits:
        row = {"text": ""} if edit in "IJ" else next(left)
        if edit != "D":
            found.append({"role": {"K": row.get("role"), "I": "user", "R": "user"}.get(edit, "assistant"), "text": row["text"]})
    return found


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        turns = [edited(r, e) for r, e in zip(rows.column("rows").to_pylist(), rows.column("edits").to_pylist())]
        columns = [rows.column("conv_id"), rows.column("part"), pa.array(turns, rows.column("rows").type)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "turns"])


def conversation_digests(repaired: Repaired) -> DataFrame:
    """``conv_id, repaired_sha256``: SHA-256 over the lines ``role:text`` of each repaired conversation.

    A hash runs through a conversation from its first turn to its last, so one
    task reads each conversation, part after part, and holds a part at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, begun = None, None, False
        for rows in batches:
            done = []
            for conv_id, turns in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist()):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest, begun = conv_id, hashlib.sha256(), False
                for turn in turns:
                    digest.update(f"{chr(10) * begun}{turn['role']}:{turn['text']}".encode())
                    begun = True
            yield written(done, rows.column(0).type)
        if digest is not None:
            yield written([(current, digest.hexdigest())], rows.column(0).type)

    def written(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "repaired_sha256"])

    parts = repaired.parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.mapInArrow(run, parts.select("conv_id").schema.add("repaired_sha256", "string"))
