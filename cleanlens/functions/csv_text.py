"""Quoting rules of CSV text, for lines and records that hold a double quote.

Only a quote at the start of a field opens a quoted field; any other quote
is an ordinary character. The functions sit inside their columns' UDFs, so
that workers need no copy of this package.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def line_states(line: Column) -> Column:
    """Whether the end of a line lies inside a quoted field: ``outside`` if the line starts outside one, ``inside`` if in one.

    Null for null lines.
    """
    def ends_inside(s: str, inside: bool) -> bool:
        at = 0
        while True:
            if not inside:
                if s.startswith('"', at):
                    at += 1
                else:
                    at = s.find(',"', at) + 2
                    if at == 1:
                        return False
            end = s.find('"', at)
            while s.startswith('""', end) and end >= 0:
                end = s.find('"', end + 2)
            if end < 0:
                return True
            at = s.find(",", end + 1) + 1
            if at == 0:
                return False
            inside = False

    @F.arrow_udf("outside boolean, inside boolean")
    def states(lines: pa.Array) -> pa.Array:
        rows = lines.to_pylist()
        return pa.array([None if s is None else {"outside": ends_inside(s, False), "inside": ends_inside(s, True)} for s in rows],
                        pa.struct([("outside", pa.bool_()), ("inside", pa.bool_())]))

    return states(line)


def quoted_fields(record: Column) -> Column:
    """The fields of a record, with quotes resolved; null for null records."""
    def fields(s: str) -> list[str]:
        out, at = [], 0
        while True:
            parts = []
            if s.startswith('"', at):
                at += 1
                while True:
                    end = s.find('"', at)
                    parts.append(s[at:end] if end >= 0 else s[at:])
                    at = end + 1 if end >= 0 else len(s)
                    if end < 0 or not s.startswith('"', at):
                        break
                    parts.append('"')
                    at += 1
            end = s.find(",", at)
            parts.append(s[at:end] if end >= 0 else s[at:])
            out.append("".join(parts))
            if end < 0:
                return out
            at = end + 1

    @F.arrow_udf("array<string>")
    def split(records: pa.Array) -> pa.Array:
        return pa.array([None if s is None else fields(s) for s in records.to_pylist()], pa.list_(pa.string()))

    return split(record)
