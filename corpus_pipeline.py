"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage is a function of (spark, docs, folder) that works on all documents
the stage before it kept; ``folder`` holds the labels the classifier learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.llm.line_dedup import drop_repeated_lines
from clipstat.llm.mixing import mixture
from clipstat.llm.packing import pack_documents
from clipstat.llm.quality import ACCEPT, score_quality, train_quality
from clipstat.llm.shingle_join import near_duplicates
from clipstat.llm.storage import Workspace
from clipstat.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, train_quality(docs, read_table(spark, folder, "labels")))
    return scored.where(F.col("score") >= ACCEPT).select(COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; one that loses all its lines goes."""
    kept = drop_repeated_lines(docs, Workspace(spark, "pipeline-lines"))
    return (kept.where("n_dropped < n_lines").select(COLUMNS)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    groups = near_duplicates(docs, Workspace(spark, "pipeline-copies"))
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which large sources, languages and topics give way to small ones."""
    return mixture(docs, Workspace(spark, "pipeline-mixing")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of equal length."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each stage's output is written and read again."""
    work = Workspace(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = work.table(f"stage-{k}", stage(spark, docs, folder))
    return docs
