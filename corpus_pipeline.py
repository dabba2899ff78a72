"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.language import UNDETERMINED, identify_language, language_prototypes
from cardiolens.llm.line_dedup import drop_common_lines
from cardiolens.llm.near_dedup import near_duplicates
from cardiolens.llm.packing import pack_documents
from cardiolens.llm.stored import stored
from cardiolens.llm.toxicity import score_toxicity, train_toxicity
from cardiolens.sources.tables import read_table


#: Most noise of random letters stays below this cosine with every language; ordinary texts, short ones too, lie above it.
MIN_LANGUAGE_SCORE = 0.1


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Rows as one column next to their text, so that an operator carries them along as ids."""
    return docs.select(F.struct("*").alias("row"), "text")


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table names. Texts that are null, have no
    letter, or are like none of these languages go; without any named language, all go."""
    found = identify_language(_whole_rows(docs), language_prototypes(docs), id_col="row")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents not predicted to be toxic by a model learned from the labels table."""
    machine = train_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(_whole_rows(docs), machine, id_col="row").where("predicted = 0").select("row.*")


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that another document keeps."""
    kept = drop_common_lines(docs, lines_col="_lines", dropped_col="_dropped").select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near duplicates, also where rows have no id or share one."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    found = near_duplicates(rows.select("number", "row.text"), id_col="number")
    return rows.join(stored(found.where("not kept").select("number")), "number", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all tokenized pieces in training sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", with_language),
    ("toxicity", without_toxic),
    ("line_dedup", without_common_lines),
    ("near_dedup", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`. Each stage's result
    is written under the checkpoint folder and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
