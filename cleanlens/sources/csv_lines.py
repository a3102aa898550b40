"""Headed CSV files held as raw lines: ``(archive, path, line_no, line)``.

A file is one ``(archive, path)``; a member of a ZIP archive has its archive
set.  Records are rebuilt the way a headed CSV reader reads them: a field
that opens with a double quote runs to its closing quote (``""`` inside is
one quote) and may span lines; lines empty outside quotes are skipped; the
first record is the header.

Whether a line break lies inside quotes depends on all lines before it in the
file.  Each line either sets that state, keeps it or turns it over, whatever
comes before; the last line that sets it and the turns since then give the
state.  A file can be huge, so both are running values per chunk of lines (one
window task per chunk) plus a per-file prefix of chunk totals; no task ever
holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanlens.functions.csv_text import line_states, quoted_fields
from cleanlens.functions.rules import CSV_NULL_TOKENS
from cleanlens.operators.normalize import snake_case_col, unique_names_within
from cleanlens.operators.running import running_columns
from cleanlens.session import written

CHUNK_LINES = 65536
BOM = "﻿"


def file_key(archive: Column, path: Column) -> Column:
    """One string per file; archive and path cannot hold U+0000."""
    return F.concat(F.coalesce(archive, F.lit("")), F.lit("\u0000"), path)


def source_expr(archive: Column, path: Column) -> Column:
    return F.when(archive.isNull(), path).otherwise(F.concat(archive, F.lit("/"), path))


def is_csv_path(path: Column) -> Column:
    return F.lower(path).endswith(".csv")


def segmented_prefix(df: DataFrame, part: str, order: str, value: str, out: str, how: str = "sum",
                     inclusive: bool = True, chunk: int = CHUNK_LINES) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` within ``part`` in ``order``
    order, computed per chunk of ``order`` values plus the prefix of the
    chunk totals, so that a hot ``part`` spreads over many tasks."""
    agg = F.sum if how == "sum" else F.max
    frame = (Window.unboundedPreceding, Window.currentRow) if inclusive else (Window.unboundedPreceding, -1)
    d = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    w_in = Window.partitionBy(part, "_chunk").orderBy(order).rowsBetween(*frame)
    d = d.withColumn("_in", agg(value).over(w_in))
    tot = d.groupBy(part, "_chunk").agg(agg(value).alias("_tot"))
    w_c = Window.partitionBy(part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.withColumn("_before", agg("_tot").over(w_c)).drop("_tot")
    d = d.join(tot, [part, "_chunk"], "left")
    if how == "sum":
        res = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        res = F.greatest(F.col("_before"), F.col("_in"))
    return d.withColumn(out, res).drop("_chunk", "_in", "_before")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing CR removed and the byte-order mark dropped from line 1."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)
    return lines.select("archive", "path", "line_no", file_key(F.col("archive"), F.col("path")).alias("fk"),
                        text.alias("text"))


def split_fields(record: Column) -> Column:
    quoted = F.contains(record, F.lit('"'))
    return F.when(quoted, quoted_fields(F.when(quoted, record))).otherwise(F.split(record, ",", -1))


def records(lines: DataFrame) -> DataFrame:
    """Every record of every CSV file: ``(fk, archive, path, rec_no, first_line_no, fields)``.

    ``rec_no`` counts from 1 and the header is record 1. What each line does to the
    quotes is written first, because every running value below reads it again.
    """
    csv = lines.filter(is_csv_path(F.col("path")))
    cl = clean_lines(csv).withColumn("s", line_states(F.when(F.contains("text", F.lit('"')), F.col("text"))))
    sets, turns = F.col("s.outside") == F.col("s.inside"), F.coalesce(F.col("s.outside") & ~F.col("s.inside"), F.lit(False))
    cl = written(cl.withColumn("turn", turns.cast("long")), "csv-lines")
    cl = segmented_prefix(cl, "fk", "line_no", "turn", "turns", "sum", inclusive=True)
    # The line number, and in the lowest bit the state that the line sets less the turns up to it.
    cl = cl.withColumn("set", F.when(sets, F.col("line_no") * 2 + (F.col("s.outside").cast("long") + F.col("turns")) % 2))
    cl = segmented_prefix(cl, "fk", "line_no", "set", "last_set", "max", inclusive=False)
    outside = (F.coalesce("last_set", F.lit(0)) + F.col("turns") - F.col("turn")) % 2 == 0
    cl = cl.filter(~(outside & (F.col("text") == "")))
    cl = cl.withColumn("_start", F.when(outside, F.col("line_no")))
    cl = segmented_prefix(cl, "fk", "line_no", "_start", "first_line_no", "max", inclusive=True)
    rec = cl.groupBy("fk", "archive", "path", "first_line_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]),
                     "\n").alias("record"))
    rec = rec.withColumn("_one", F.lit(1))
    rec = segmented_prefix(rec, "fk", "first_line_no", "_one", "rec_no", "sum", inclusive=True)
    return rec.select("fk", "archive", "path", F.col("rec_no").cast("bigint"), "first_line_no",
                      split_fields(F.col("record")).alias("fields"))


def parse_csv_files(lines: DataFrame, rec: DataFrame | None = None) -> DataFrame:
    """One row per data record of every CSV file, readable or not:
    ``(archive, path, record_no, first_line_no, fields, field_count, header_count)``."""
    rec = rec if rec is not None else records(lines)
    head = rec.filter(F.col("rec_no") == 1).select("fk", F.size("fields").alias("header_count"))
    body = rec.filter(F.col("rec_no") > 1).join(head, "fk")
    return body.select("archive", "path", (F.col("rec_no") - 1).alias("record_no"),
                       F.col("first_line_no").cast("bigint"), "fields", F.size("fields").cast("int").alias("field_count"),
                       F.col("header_count").cast("int"))


def headers(lines: DataFrame, rec: DataFrame | None = None) -> DataFrame:
    """``(fk, archive, path, header)``: the header fields of each CSV file that has one."""
    rec = rec if rec is not None else records(lines)
    return rec.filter(F.col("rec_no") == 1).select("fk", "archive", "path", F.col("fields").alias("header"))


def unreadable_csv_files(lines: DataFrame, rec: DataFrame | None = None) -> DataFrame:
    """Files a CSV reader must skip: ``(archive, path, reason, bad_line_no, expected, seen)``."""
    files = lines.select("archive", "path").distinct()
    rec = rec if rec is not None else records(lines)
    head = rec.filter(F.col("rec_no") == 1).select("fk", F.size("fields").alias("expected"))
    wide = rec.filter(F.col("rec_no") > 1).join(head, "fk").filter(F.size("fields") > F.col("expected"))
    bad = wide.groupBy("fk").agg(F.min_by(F.struct(F.col("first_line_no").alias("bad_line_no"),
                                                   F.size("fields").alias("seen"), "expected"),
                                          F.col("first_line_no")).alias("b"))
    f = files.withColumn("fk", file_key(F.col("archive"), F.col("path")))
    j = f.join(head.select("fk", F.lit(True).alias("has_header")), "fk", "left").join(bad, "fk", "left")
    reason = (F.when(~is_csv_path(F.col("path")), F.lit("not_csv"))
              .when(F.col("has_header").isNull(), F.lit("no_header"))
              .when(F.col("b").isNotNull(), F.lit("too_many_fields")))
    j = j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    tm = F.col("reason") == "too_many_fields"
    return j.select("archive", "path", "reason", F.when(tm, F.col("b.bad_line_no")).cast("bigint").alias("bad_line_no"),
                    F.when(tm, F.col("b.expected")).cast("int").alias("expected"),
                    F.when(tm, F.col("b.seen")).cast("int").alias("seen"))


def readable_files(lines: DataFrame, rec: DataFrame | None = None) -> DataFrame:
    """``(fk, archive, path, source, rows, cols, header)`` of every readable CSV file."""
    rec = rec if rec is not None else records(lines)
    head = rec.filter(F.col("rec_no") == 1).select("fk", "archive", "path", F.col("fields").alias("header"))
    body = rec.filter(F.col("rec_no") > 1).join(head.select("fk", F.size("header").alias("_hc")), "fk")
    stats = body.groupBy("fk").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_if(F.size("fields") > F.col("_hc")).alias("_wide"))
    j = head.join(stats, "fk", "left").filter(F.coalesce(F.col("_wide"), F.lit(0)) == 0)
    return j.select("fk", "archive", "path", source_expr(F.col("archive"), F.col("path")).alias("source"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.size("header").cast("int").alias("cols"), "header")


def version_stem(path: Column) -> Column:
    """File name without its last extension, in snake case."""
    return snake_case_col(F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", ""))


def dataset_name(path: Column) -> Column:
    """What the uploads of one dataset share: the file name up to its first ``_``, or else without the extension."""
    name = F.substring_index(path, "/", -1)
    return F.when(F.contains(name, F.lit("_")), F.substring_index(name, "_", 1)).otherwise(F.regexp_replace(name, r"\.[^.]*\z", ""))


SCOPES = ("all", "plain", "archive")


def manifest(lines: DataFrame, scope: str = "all", rec: DataFrame | None = None) -> DataFrame:
    """Each readable CSV file as a named version: ``(version, source, seq,
    rows, cols, fk, archive, path, header)``.

    Files are ordered by source in code-point order; a version is the file
    stem in snake case, with the first free ``_1``, ``_2`` ... when an
    earlier file took it.  Only names that are equal up to such suffixes can
    meet, so each family of names is settled by a task of its own.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}")
    rf = readable_files(lines, rec)
    if scope == "plain":
        rf = rf.filter(F.col("archive").isNull())
    elif scope == "archive":
        rf = rf.filter(F.col("archive").isNotNull())
    rf = running_columns(rf, ("source", "fk"), {"seq": F.lit(1)}).withColumn("seq", F.col("seq").cast("int"))
    stems = rf.select("fk", "seq", version_stem(F.col("path")).alias("stem"))
    named = unique_names_within(stems.withColumn("family", F.regexp_replace("stem", r"(_[0-9]+)+\z", "")), "family", "seq", "stem", "version")
    return rf.join(named.select("fk", "version"), "fk").select("version", "source", "seq", "rows", "cols", "fk", "archive", "path", "header")


def mangled_header(header: Column) -> Column:
    """Header names as read: the j-th repeat of a name X becomes 'X.j'."""
    def name_at(x, i):
        before = F.size(F.filter(F.slice(header, 1, i), lambda y: y == x))
        return F.when(before > 0, F.concat(x, F.lit("."), before.cast("string"))).otherwise(x)

    return F.transform(header, name_at)


def cells(lines: DataFrame, versions: DataFrame, rec: DataFrame | None = None) -> DataFrame:
    """Raw cells of the given versions: ``(version, record_no, position,
    column, raw, is_null)``; fields missing from short records are null."""
    body = parse_csv_files(lines, rec).withColumn("fk", file_key(F.col("archive"), F.col("path")))
    v = versions.select("fk", "version", mangled_header(F.col("header")).alias("names"))
    j = body.join(v, "fk")
    exploded = j.select("version", "record_no", "fields", "field_count",
                        F.posexplode(F.col("names")).alias("position", "column"))
    raw = F.when(F.col("position") < F.col("field_count"), F.col("fields")[F.col("position")])
    return exploded.select("version", "record_no", F.col("position").cast("int"), "column", raw.alias("raw")).withColumn(
        "is_null", F.col("raw").isNull() | F.col("raw").isin(list(CSV_NULL_TOKENS)))


def version_columns(versions: DataFrame) -> DataFrame:
    """``(version, position, column)`` from each version's header."""
    return versions.select("version", F.posexplode(mangled_header(F.col("header"))).alias("position", "column")).select(
        "version", F.col("position").cast("int"), "column")
