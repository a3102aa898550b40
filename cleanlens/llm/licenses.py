"""Find licence texts by the digest of a canonical form.

Case, punctuation, line breaks, titles, copyright statements and spelling
variants do not count, nor do the instructions for use that follow some
licences. What remains is hashed and joined to the digests of known licences:
whole texts to whole licences, and single lines to one-line notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm.license_texts import NOTICES, TEXTS, TITLES

#: Spellings that licence lists treat as equal, without punctuation; the second form is the canonical one.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non infringement": "noninfringement",
    "non commercial": "noncommercial", "acknowledgement": "acknowledgment", "organisation": "organization",
    "favour": "favor", "honour": "honor", "programme": "program", "fulfilment": "fulfillment",
    "copyright owner": "copyright holder", "per cent": "percent", "whilst": "while",
}
#: Words that follow "copyright" where a line inside a licence begins with it; anything else there is a holder.
_NO_HOLDER = ("holders?|owners?|ownership|notices?|licen[sc]es?|laws?|lines?|disclaimers?|interests?|permissions?|statements?|treaty|treaties|"
              "doctrines?|patents?|and|or|of|on|in|to|if|is|are|also|like|those|resulting|the (software|library|program)")
#: A line that only says whose work it is. "(c)" alone also numbers clauses, so a year has to follow it.
COPYRIGHT_LINE = rf"^\W*(copyright\b(?!\W*$)(?!\W+({_NO_HOLDER})\b)(?!,)|\(c\)\s*(copyright\b|\d{{4}})|©|all rights reserved\W*$)"
#: What may stand above a licence: its title, the rest of a copyright statement, and the head of GNU licences with any address.
HEAD = (rf"^((the )?({'|'.join(sorted(TITLES, key=len, reverse=True))}) |(all )?(rights )?reserved )*"
        r"(.{0,250}?verbatim copies of this license document( but changing it is not allowed)? )?")
#: Instructions for use after a licence, which hold a copyright statement to fill in.
INSTRUCTIONS = (r" (end of terms and conditions( (appendix )?how to apply .{0,4000})?"
                r"|addendum how to use this license .{0,4000}|exhibit a mozilla public license .{0,4000})$")


def plain_lines(text: Column) -> Column:
    """The words of each line in lower case, one space apart; copyright and empty lines are left out."""
    lines = F.filter(F.split(F.lower(text), r"[\r\n]+"), lambda x: ~x.rlike(COPYRIGHT_LINE))
    words = F.transform(lines, lambda x: F.trim(F.regexp_replace(F.replace(x, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]+", " ")))
    return F.filter(words, lambda x: x != "")


def spelled(words: Column) -> Column:
    """Plain words in their canonical spelling."""
    for old, new in SPELLINGS.items():
        words = F.replace(words, F.lit(old), F.lit(new))
    return words


def whole_text(lines: Column) -> Column:
    """Plain lines as one canonical text, however they were broken, without what may surround a licence."""
    return F.regexp_replace(F.regexp_replace(spelled(F.array_join(lines, " ")), HEAD, ""), INSTRUCTIONS, "")


def digest(canonical: Column) -> Column:
    return F.sha2(canonical.cast("binary"), 256)


def known_digests(spark: SparkSession, texts: dict[str, str] = TEXTS, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``digest, license, whole``: one row for each known text (``whole``) and notice line."""
    rows = [(k, v, True) for k, v in texts.items()] + [(k, v, False) for k, lines in notices.items() for v in lines]
    known = spark.createDataFrame(rows, "license string, text string, whole boolean")
    lines = plain_lines(F.col("text"))
    form = F.when(F.col("whole"), whole_text(lines)).otherwise(spelled(F.array_join(lines, " ")))
    return known.select(digest(form).alias("digest"), "license", "whole")


def find_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence found: ``key, license, line``.

    ``line`` is null where the whole text is a licence, otherwise the number of
    the notice among the text's lines, from 1, without empty and copyright
    lines. Null and empty texts match nothing. ``known`` is a small table, and
    Spark broadcasts it if it measures it so.
    """
    lines = docs.select(F.col(key).alias("key"), plain_lines(F.col(text)).alias("lines"))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), digest(whole_text(F.col("lines"))).alias("digest")))
    single = F.transform("lines", lambda x, i: F.struct((i + 1).alias("line"), digest(spelled(x)).alias("digest")))
    units = lines.select("key", F.inline(F.concat(whole, single)))
    found = units.join(known, (units["digest"] == known["digest"]) & (F.col("whole") == F.col("line").isNull()))
    return found.select(F.col("key").alias(key), "license", "line")
