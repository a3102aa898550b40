"""Normalisation: standard column names, missing tokens, dates and numbers.

All transforms are column expressions.  The only decision that needs data -
whether a text column looks numeric - reads a window-limited sample of the
first values of each column, so only a few hundred values per column and
partition are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.functions import rules
from cleanlens.functions.exprs import col, is_string, strip_ws

_NOT_NAME_CHARS = re.compile(r"[^A-Za-z0-9_ \-]")
_SEPARATOR_RUNS = re.compile(r"[\s\-]+")


def snake_case(name: str) -> str:
    """Delete characters other than ASCII letters, digits, '_', space and '-';
    strip; turn runs of whitespace or hyphens into '_'; lowercase."""
    kept = _NOT_NAME_CHARS.sub("", name).strip()
    return _SEPARATOR_RUNS.sub("_", kept).lower()


def snake_case_col(c: Column) -> Column:
    """``snake_case`` as a Column, for names held in data."""
    kept = F.trim(F.regexp_replace(c, r"[^A-Za-z0-9_ \-]", ""))
    return F.lower(F.regexp_replace(kept, r"[ \-]+", "_"))


def _naming() -> Callable[[Iterable[str]], list[str]]:
    """``unique_names``, made inside a function so that Spark ships it whole to workers without this package."""
    def unique_names(names: Iterable[str]) -> list[str]:
        """Suffix a name equal to an earlier one with the first free ``_1``, ``_2``, ..."""
        taken, following, out = set(), {}, []
        for n in names:
            cand, k = n, following.get(n, 1)
            while cand in taken:
                cand, k = f"{n}_{k}", k + 1
            taken.add(cand)
            following[n] = k
            out.append(cand)
        return out

    return unique_names


unique_names = _naming()


def unique_names_within(df: DataFrame, group: str, order: str, name: str, out: str) -> DataFrame:
    """``df`` with column ``out``: ``name`` made unique among the rows of its ``group``, in order of ``order``.

    Each group is named by one task, in linear time.
    """
    def named(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        return pdf.assign(**{out: suffixed(pdf[name])})

    suffixed = unique_names
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.StringType())])
    return df.groupBy(group).applyInPandas(named, schema)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case form, suffixing collisions."""
    return df.toDF(*unique_names([snake_case(c) for c in df.columns]))


def missing_token_null(c: Column, tokens: Iterable[str] = rules.MISSING_TOKENS) -> Column:
    """Stripped text, or null when it (lowercased) is a missing-value token."""
    s = strip_ws(c)
    return F.when(F.lower(s).isin(list(tokens)), F.lit(None).cast("string")).otherwise(s)


def normalize_missing(df: DataFrame, tokens: Iterable[str] = rules.MISSING_TOKENS) -> DataFrame:
    """Strip text cells and turn missing-value tokens into nulls; other columns unchanged."""
    toks = list(tokens)
    out = [missing_token_null(col(f.name), toks).alias(f.name) if is_string(f.dataType) else col(f.name)
           for f in df.schema.fields]
    return df.select(*out)


_DATE_LAYOUTS = (
    # (pattern, group of year, month, day, hour, minute, second); 0 = absent
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 1, 2, 0, 0, 0)),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$", (3, 1, 2, 4, 5, 0)),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3, 0, 0, 0)),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$", (1, 2, 3, 4, 5, 6)),
)


def parse_date_text(c: Column) -> Column:
    """Month-first date text to TIMESTAMP_NTZ: M/D/YYYY, M/D/YYYY H:MM,
    YYYY-MM-DD or YYYY-MM-DD HH:MM:SS after stripping; anything else, or a
    day or time that does not exist, gives null.  No time zone is involved."""
    s = strip_ws(c)
    parts = []
    for pattern, groups in _DATE_LAYOUTS:
        def g(k: int) -> Column:
            if k == 0:
                return F.lit(0)
            return F.regexp_extract(s, pattern, k).cast("int")

        ts = F.try_make_timestamp_ntz(g(groups[0]), g(groups[1]), g(groups[2]), g(groups[3]), g(groups[4]),
                                      g(groups[5]).cast("decimal(16,6)"))
        parts.append(F.when(s.rlike(pattern) & (g(groups[5]) < 60), ts))
    return F.coalesce(*parts)


def date_columns(df: DataFrame, hints: tuple[str, ...] = rules.DATE_HINTS) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType) and rules.is_date_column(f.name, hints)]


def parse_dates(df: DataFrame, columns: Sequence[str] | None = None, keep_unparsed: bool = True) -> DataFrame:
    """Parse date columns in place.  With ``keep_unparsed`` a column chosen by
    name is left alone when none of its values parses."""
    chosen = list(columns) if columns is not None else date_columns(df)
    if not chosen:
        return df
    if keep_unparsed and columns is None:
        hits = df.agg(*[F.count(parse_date_text(col(c))).alias(f"p{j}") for j, c in enumerate(chosen)]).collect()[0]
        chosen = [c for j, c in enumerate(chosen) if hits[f"p{j}"] > 0]
    return df.select(*[parse_date_text(col(c)).alias(c) if c in chosen else col(c) for c in df.columns])


def numeric_text(c: Column) -> Column:
    """Text with thousands separators removed."""
    return F.regexp_replace(c, ",", "")


def looks_numeric(c: Column) -> Column:
    return numeric_text(c).rlike(rules.NUMERIC_TEXT_PATTERN)


def numeric_decisions(df: DataFrame, order_col: str, columns: Sequence[str] | None = None, sample: int = 200,
                      min_share: float = 0.8) -> dict[str, bool]:
    """Per text column: do more than ``min_share`` of its first ``sample``
    non-null values (in ``order_col`` order) read as numbers?"""
    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if is_string(f.dataType) and f.name != order_col]
    if not cols:
        return {}
    long = df.select(col(order_col).alias("_o"), *[col(c).alias(f"_s{j}") for j, c in enumerate(cols)]).unpivot(
        "_o", [f"_s{j}" for j in range(len(cols))], "_col", "_v").filter(F.col("_v").isNotNull())
    w = Window.partitionBy("_col").orderBy("_o")
    first = long.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= sample)
    share = first.groupBy("_col").agg(F.avg(looks_numeric(F.col("_v")).cast("double")).alias("share")).collect()
    got = {r["_col"]: r["share"] for r in share}
    return {c: (got.get(f"_s{j}") or 0.0) > min_share for j, c in enumerate(cols)}


def coerce_value(c: Column) -> Column:
    """The number a text cell holds (commas removed), or null."""
    t = numeric_text(c)
    return F.when(t.rlike(rules.NUMERIC_TEXT_PATTERN), t.cast("double"))


def coerce_numeric(df: DataFrame, order_col: str = "row_id", columns: Sequence[str] | None = None,
                   sample: int = 200, min_share: float = 0.8) -> DataFrame:
    """Convert text columns that look numeric; failures become null.  A
    converted column is bigint when no value has a fractional part, else double."""
    dec = numeric_decisions(df, order_col, columns, sample, min_share)
    conv = [c for c, ok in dec.items() if ok]
    if not conv:
        return df
    frac = df.agg(*[F.count_if(looks_numeric(col(c)) & F.contains(numeric_text(col(c)), F.lit("."))).alias(f"f{j}")
                    for j, c in enumerate(conv)]).collect()[0]
    typed = {c: ("double" if frac[f"f{j}"] > 0 else "bigint") for j, c in enumerate(conv)}
    out = []
    for c in df.columns:
        if c in typed:
            v = coerce_value(col(c))
            if typed[c] == "bigint":
                v = F.when(numeric_text(col(c)).rlike(r"^[-+]?[0-9]+$"), numeric_text(col(c)).try_cast("bigint"))
            out.append(v.alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def preprocess(df: DataFrame, order_col: str = "row_id", tokens: Iterable[str] = rules.MISSING_TOKENS) -> DataFrame:
    """Standard names, then missing tokens nulled, then dates parsed, then
    numeric text converted - in that order, so tokens never count as text."""
    std = standardize_columns(df)
    order = snake_case(order_col) if order_col in df.columns else order_col
    out = normalize_missing(std, tokens)
    out = parse_dates(out)
    return coerce_numeric(out, order)
