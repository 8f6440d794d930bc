"""Licence scan by canonical digests, in DataFrame functions only.

A text is brought to a canonical form (case, punctuation, line breaks, copyright statements and equivalent spellings aside), and its digest is
looked up among the digests of known licences. Whole documents are looked up, and so is each of their lines,
since a notice is often one line of a longer text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.llm.licence_texts import CHANGING_PARTS, EQUIVALENT_SPELLINGS, KNOWN_LICENCES, LICENCE_MARKS
from onomast.sources.tables import read_table

#: Words that follow "copyright" within a licence's own sentences, where no holder's name begins. They matter if a line is broken there.
SENTENCE_WORDS = (
    r"holders?|owners?|ownership|notices?|licen[cs]\w*|laws?|patents?|statements?|lines?|interests?|disclaimers?|treat(?:y|ies)|doctrines?|"
    r"permissions?|acts?|status|terms|information|files?|protections?|rights?|works?|infringements?|"
    r"and|or|in|on|of|to|if|is|are|as|for|with|also|that|this|those|shall|will|may|remains?|under|from|applies|conditions?"
)
#: Copyright statements: the sign or word with a year, a placeholder or a holder, up to the end of the line.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\r\n]*(?:"
    rf"(?:\(c\)[ \t]*)?copyright[ \t:]*(?:\(c\)|©|[\d<\[{{]|(?<=[ \t:])(?!(?:{SENTENCE_WORDS})\b)\p{{L}}).*"
    r"|©.*|\(c\)[ \t]*[\d<\[{].*|all rights reserved\b)"
)
NO_WORD_CHARACTERS = r"[^\p{L}\p{N}]+"


def canonical_text(text: Column) -> Column:
    """Lower-case words parted by single spaces, without copyright statements, in one spelling."""
    words = F.lower(F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, " "), NO_WORD_CHARACTERS, " "))
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, usual in EQUIVALENT_SPELLINGS:
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    for part, usual in CHANGING_PARTS:
        words = F.regexp_replace(words, part, usual)
    return F.trim(words)


def known_licences(spark: SparkSession, licences: list[tuple[str, str]] = KNOWN_LICENCES) -> DataFrame:
    """Digests of the given (licence, wording) pairs: licence, digest."""
    rows = F.explode(F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(wording).alias("wording")) for name, wording in licences)))
    return (
        spark.range(1)
        .select(rows.alias("known"))
        .select(F.col("known.licence").alias("licence"), F.sha2(canonical_text(F.col("known.wording")), 256).alias("digest"))
        .distinct()
    )


def _marked(text: Column, marks: list[str]) -> Column:
    """Whether a text has any of the marks in it (always, if there are none)."""
    lower = F.lower(text)
    return reduce(or_, [F.contains(lower, F.lit(mark)) for mark in marks]) if marks else F.lit(True)


def scan_licences(
    documents: DataFrame, licences: DataFrame, id_column: str = "doc_id", text_column: str = "text", marks: list[str] = LICENCE_MARKS
) -> DataFrame:
    """Licences whose wording is a whole text or one whole line of it: id, licence, whole_text, lines.

    ``lines`` counts the lines that match; it is 0 if only the text as a whole does. Texts that are null or have no
    word match nothing. ``licences`` (licence, digest) is a table of known wordings and so small enough to broadcast.
    ``marks`` are lower-case strings of which every known wording has one; a text or line with none of them cannot match, and
    is not brought to canonical form. Pass an empty list if the licences have no such marks.
    """
    lines = F.transform(F.split(F.col(text_column), r"\R"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("part")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col(text_column).alias("part")))
    units = documents.where(_marked(F.col(text_column), marks)).select(F.col(id_column).alias("id"), F.explode(F.concat(whole, lines)).alias("unit"))
    parts = units.where(_marked(F.col("unit.part"), marks)).select("id", "unit.whole", "unit.part")
    digests = parts.select("id", "whole", canonical_text(F.col("part")).alias("words")).where("words != ''").select("id", "whole", F.sha2("words", 256).alias("digest"))
    return (
        digests.join(F.broadcast(licences), "digest")
        .groupBy("id", "licence")
        .agg(F.max("whole").alias("whole_text"), F.count(F.when(~F.col("whole"), True)).alias("lines"))
        .withColumnRenamed("id", id_column)
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated by each document."""
    return scan_licences(read_table(spark, data_dir, "documents"), known_licences(spark))
