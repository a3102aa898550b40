"""Column expressions shared by every operator.

Everything here builds a ``pyspark.sql.Column`` and stays inside the JVM, so
Catalyst can fold, push down and code-generate it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that Python's str.strip() removes: Unicode White_Space plus the
# four ASCII information separators that Java's \s does not cover.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$"

FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def col(name: str) -> Column:
    """Address a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_float(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def is_time(dt: T.DataType) -> bool:
    return isinstance(dt, TIME_TYPES)


def missing(c: Column, dt: T.DataType) -> Column:
    """True where a cell is missing: null, or NaN in a floating column."""
    if is_float(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(c: Column, dt: T.DataType) -> Column:
    """The value where present, null where missing (NaN becomes null)."""
    if is_float(dt):
        return F.when(~F.isnan(c), c)
    return c


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round half up in double arithmetic: floor(x * 10^d + 0.5) / 10^d."""
    scale = float(10**digits)
    return (F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def strip_ws(c: Column) -> Column:
    """Strip Unicode whitespace (tabs and line breaks included) at both ends."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def blank(c: Column) -> Column:
    """Whether nothing but Unicode whitespace is in a text; found by its first other character, so without a copy of it.

    Most texts begin with a printable ASCII character, which needs no pattern."""
    return F.when(F.ascii(c).between(33, 126), False).otherwise(~c.rlike(r"(?U)[^\s\x1c-\x1f]"))


def text_form(c: Column, dt: T.DataType) -> Column:
    """Text of a cell as a tabular tool prints it.

    Integers as digits, doubles as plain decimals that always keep a
    fractional part (``1`` differs from ``1.0``), in scientific form where ten
    decimals do not hold them, booleans as ``true`` / ``false``, times in ISO form, text unchanged.  NaN prints as ``nan``.
    """
    if is_string(dt):
        return c
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if is_float(dt):
        dec = c.cast("decimal(38,10)").cast("string")
        plain = F.regexp_replace(F.regexp_replace(dec, r"0+$", ""), r"\.$", ".0")
        plain = F.regexp_replace(plain, r"^-0\.0$", "0.0")
        big = F.abs(c) >= F.lit(1e27)
        return (
            F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("nan"))
            .when(c == F.lit(float("inf")), F.lit("inf"))
            .when(c == F.lit(float("-inf")), F.lit("-inf"))
            .when(big | (plain.cast("double") != c), c.cast("string"))
            .otherwise(plain)
        )
    if isinstance(dt, T.DecimalType):
        return c.cast("string")
    if isinstance(dt, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dt, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    if isinstance(dt, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(c)))
    if isinstance(dt, (T.ArrayType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def day_cut(c: Column, dt: T.DataType) -> Column:
    """Cut timestamps to their calendar day; other values pass through."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    return c


def data_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[tuple[int, str, T.DataType]]:
    """``(position, name, type)`` of the columns that carry data.

    Columns are addressed by position so that repeated names stay usable.
    """
    skip = set(exclude)
    return [(i, f.name, f.dataType) for i, f in enumerate(df.schema.fields) if f.name not in skip]


def by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``_c<position>`` so that repeated names can be addressed."""
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))])


def unpivot_row(agg: DataFrame, rows: Sequence[dict[str, Column]], schema: str) -> DataFrame:
    """Turn one wide aggregate row into a long table, one struct per entry.

    ``rows`` holds one ``{output column: expression}`` mapping per output row;
    every mapping must produce the columns of ``schema`` in order.
    """
    spark = agg.sparkSession
    if not rows:
        return spark.createDataFrame([], schema)
    fields = T._parse_datatype_string(schema).fields
    structs = [
        F.struct(*[r[f.name].cast(f.dataType).alias(f.name) for f in fields]) for r in rows
    ]
    return agg.select(F.inline(F.array(*structs)))


def empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)
