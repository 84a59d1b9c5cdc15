"""Settings of configuration files, found in line tables whatever a file's size.

A setting runs from ``<property>`` to the next ``</property>``, often over many
lines, and comments may hide parts of it. So a line's meaning depends on all lines
before it. To read one file in many tasks, it is cut into chunks of lines:

1. Each chunk is reduced to what it does to the reading state: is the text inside
   a comment, and inside a setting? This needs only the lines that hold a mark.
2. Going through a file's chunks in order, one small row each, gives the state in
   which every chunk starts.
3. Each chunk then gives its settings, and pieces of those that cross its ends,
   which are put together by the place where the setting starts.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 64 * 1024 * 1024
MARKS = ("<!--", "-->", "<property>", "</property>")
_MARK = re.compile("|".join(MARKS))
_STATES = [(comment, inside) for comment in (False, True) for inside in (False, True)]
_ENTRY = "path STRING, chunk BIGINT, comment BOOLEAN, inside BOOLEAN, started BIGINT, number INT, part INT"


def _read(text: str, comment: bool, inside: bool) -> tuple[list[tuple[int, str, bool]], bool, bool, int]:
    """Settings of a text that starts in the given state.

    Returns ``(number, text, closed)`` of each, the state at the end, and the number
    of the last setting. The one that is open at the start has number -1.
    """
    found, parts, number, at = [], [], -1, 0
    for mark in _MARK.finditer(text):
        kind = mark.group()
        if comment:
            comment = kind != "-->"
            at = mark.end()
            continue
        if kind == "<!--":
            parts.append(text[at:mark.start()])
            comment, at = True, mark.end()
        elif kind == "<property>" and not inside:
            number, inside, parts, at = number + 1, True, [], mark.end()
        elif kind == "</property>" and inside:
            found.append((number, "".join([*parts, text[at:mark.start()]]), True))
            inside, parts, at = False, [], mark.end()
    if inside:
        found.append((number, "".join([*parts, "" if comment else text[at:]]), False))
    return found, comment, inside, number


def _text(lines: pa.Table) -> str:
    rows = sorted(zip(lines["offset"].to_pylist(), lines["value"].to_pylist()))
    return "".join(f"{value}\n" for _, value in rows)


def _effect(lines: pa.Table) -> pa.Table:
    """For each state at the start of a chunk, the state at its end."""
    text, ends = _text(lines), []
    for comment, inside in _STATES:
        _, comment_after, inside_after, number = _read(text, comment, inside)
        ends.append({"comment": comment_after, "inside": inside_after, "number": number})
    return pa.table({"path": lines["path"][:1], "chunk": lines["chunk"][:1],
                     "ends": pa.array([ends], pa.list_(pa.struct([("comment", pa.bool_()), ("inside", pa.bool_()),
                                                                 ("number", pa.int32())])))})


def _entries(effects: pa.Table) -> pa.Table:
    """The state in which each chunk of a file starts.

    ``started, number`` name the setting that is open there, and ``part`` counts
    its pieces. They are null if that setting never ends.
    """
    comment, inside, started, number, part, rows, waiting = False, False, None, None, 0, [], []
    for row in sorted(effects.to_pylist(), key=lambda x: x["chunk"]):
        entry = {"path": row["path"], "chunk": row["chunk"], "comment": comment, "inside": inside,
                 "started": None, "number": None, "part": None}
        rows.append(entry)
        if inside:
            part += 1
            waiting.append((entry, {"started": started, "number": number, "part": part}))
        end = row["ends"][_STATES.index((comment, inside))]
        if inside and not (end["inside"] and end["number"] == -1):
            for open_entry, setting in waiting:
                open_entry.update(setting)
            waiting = []
        if end["inside"] and end["number"] >= 0:
            started, number, part = row["chunk"], end["number"], 0
        comment, inside = end["comment"], end["inside"]
    return pa.table({name: pa.array([r[name] for r in rows], kind) for name, kind in zip(
        rows[0], (pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int32(), pa.int32()))})


def _pieces(lines: pa.Table, entry: pa.Table) -> pa.Table:
    """Each setting of a chunk: where it starts, which piece this is, and its text."""
    rows, state = [], entry.to_pylist()[0]
    if len(lines):
        for number, text, closed in _read(_text(lines), state["comment"], state["inside"])[0]:
            if number >= 0:
                rows.append((state["path"], state["chunk"], number, 0, text, closed))
            elif state["started"] is not None:
                rows.append((state["path"], state["started"], state["number"], state["part"], text, closed))
    kinds = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.bool_())
    columns = zip(*rows) if rows else [()] * 6
    return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                ["path", "chunk", "number", "part", "text", "closed"])


def setting_texts(lines: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``path, chunk, number, text``: each setting without its comments, in order of chunk and number.

    A comment that never ends hides the rest of its file; a setting that never
    ends is none.
    """
    dealt = lines.select("path", F.floor(F.col("offset") / chunk_bytes).alias("chunk"), "offset", "value")
    marked = reduce(lambda a, b: a | b, [F.col("value").contains(mark) for mark in MARKS])
    every = dealt.groupBy("path", "chunk").agg(F.lit(-1).cast("bigint").alias("offset"), F.lit("").alias("value"))
    state = "struct<comment:boolean,inside:boolean,number:int>"
    entries = (dealt.filter(marked).union(every).groupBy("path", "chunk")
               .applyInArrow(_effect, f"path STRING, chunk BIGINT, ends array<{state}>")
               .groupBy("path").applyInArrow(_entries, _ENTRY))
    pieces = dealt.groupBy("path", "chunk").cogroup(entries.groupBy("path", "chunk")).applyInArrow(
        _pieces, "path STRING, chunk BIGINT, number INT, part INT, text STRING, closed BOOLEAN")
    # Dealt by chunk, the settings need no further shuffle to be numbered or counted by chunk.
    whole = pieces.repartition("path", "chunk").groupBy("path", "chunk", "number").agg(
        F.array_sort(F.collect_list(F.struct("part", "text"))).alias("pieces"), F.max("closed").alias("closed"))
    return whole.filter("closed").select("path", "chunk", "number", F.array_join("pieces.text", "").alias("text"))
