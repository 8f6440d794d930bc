"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame, which is written as Parquet and read again as the
next stage's documents. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.llm.byte_conv_language import UNDETERMINED, fit_languages, identify_languages
from onomast.llm.exact_duplicates import exact_duplicates
from onomast.llm.repeated_passages import remove_repeated_passages
from onomast.llm.sequence_packing import pack_documents
from onomast.llm.simhash_groups import simhash_groups
from onomast.llm.staging import staged
from onomast.sources.tables import read_table


def _keep(documents: DataFrame, kept_ids: DataFrame) -> DataFrame:
    return documents.join(kept_ids.select("doc_id").distinct(), "doc_id", "left_semi").select(documents.columns)


def identify_language(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Fill in a missing language; documents without any text in a language go.

    If no document names its language there is none to fill in, and it stays null.
    """
    rows = documents.select(F.struct("*").alias("row"), "text")
    found = identify_languages(rows, fit_languages(documents), id_column="row").where(~F.col("lang_pred").eqNullSafe(UNDETERMINED))
    columns = [F.col("row")[name].alias(name) for name in documents.columns if name != "lang"]
    return found.select(*columns, F.coalesce(F.col("row.lang"), "lang_pred").alias("lang")).select(documents.columns)


def drop_exact_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id stays; of rows with the same id, one stays.

    Documents without an id go.
    """
    return _keep(documents, exact_duplicates(documents).where("kept")).dropDuplicates(["doc_id"])


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id stays. Documents without an id go."""
    return _keep(documents, simhash_groups(documents).where("doc_id = component_id"))


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Passages that an earlier document has too are cut; documents of which nothing is left go, and those without an id.

    Ids are expected to be unique, as the stages before leave them: rows that share an id get the text of one of them.
    """
    cut = remove_repeated_passages(documents).where("n_removed = 0 OR n_removed < n_words")
    texts = cut.select("doc_id", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars")).dropDuplicates(["doc_id"])
    return documents.drop("text", "n_chars").join(texts, "doc_id").select(documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents are packed into training sequences of a byte-level model."""
    return pack_documents(documents.select("doc_id", F.octet_length("text").alias("n_bytes")), "n_bytes")


STAGES = [
    ("identify language", identify_language),
    ("drop exact duplicates", drop_exact_duplicates),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed sequences."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return documents
