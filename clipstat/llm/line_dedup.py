"""Removes lines that other documents already hold, by sorted line hashes.

Only line hashes are shuffled. They are dealt out by range and sorted by
(hash, document, position), so that the first occurrence of each line leads
its run; what comes back to a document is a sparse bitmap of dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipstat.llm.storage import Workspace
from clipstat.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
#: A line with more than this share of all lines, and this many occurrences, is frequent: at most 1 / FREQUENT lines are.
FREQUENT, LEAST_FREQUENT = 0.00002, 1_000
WORD = 64


def lines_of(text: Column) -> Column:
    """A text's lines, split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no ASCII white space around them, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def dropped_lines(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
                  min_chars: int = 10) -> DataFrame:
    """(id, dropped): for each document that loses lines, a map from word number to 64 bits of dropped lines.

    Bit p % 64 of word p // 64 stands for line p (from 0); words without a
    dropped line are absent. A line is dropped when its key has at least
    ``min_chars`` characters and a document with a smaller id holds the key
    too; repeats within that first document stay.
    """
    spread = docs.select(F.col(id_col).alias("doc"), F.posexplode(lines_of(F.col(text_col))).alias("pos", "line"))
    keyed = spread.select("doc", "pos", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    hashed = work.table("lines", keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                                              "doc", "pos"))
    # A line that many documents repeat would make one task's run very long. Partial counts find these few
    # lines and their first documents; their occurrences then stay where they are.
    limit = max(LEAST_FREQUENT, hashed.count() * FREQUENT)
    frequent = work.table("frequent", hashed.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("doc").alias("first"))
                          .where(F.col("n") > limit).drop("n"))
    often = hashed.join(F.broadcast(frequent), ["h1", "h2"]).select("doc", "pos", "first")
    run = Window.partitionBy("h1", "h2").orderBy("doc", "pos")
    rest = (hashed.join(F.broadcast(frequent), ["h1", "h2"], "left_anti").repartitionByRange("h1")
            .sortWithinPartitions("h1", "h2", "doc", "pos")
            .select("doc", "pos", F.first("doc").over(run).alias("first")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("pos") % WORD).cast("int"))
    words = (often.unionByName(rest).where("doc > first")
             .groupBy("doc", F.floor(F.col("pos") / WORD).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")))
    return words.groupBy(F.col("doc").alias(id_col)).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """``docs`` with the text's remaining lines, and the columns ``n_lines`` and ``n_dropped``.

    Ids must be unique and not null. A text without dropped lines stays as it
    is (null too); one that loses every line becomes empty. Columns of
    ``docs`` named n_lines or n_dropped are replaced.
    """
    # Renamed so that no column of docs can clash with the bitmap.
    bitmaps = dropped_lines(docs, work, id_col, text_col, min_chars).select(
        F.col(id_col).alias("_dropped_id"), F.col("dropped").alias("_dropped"))
    joined = docs.join(bitmaps, docs[id_col] == bitmaps["_dropped_id"], "left")
    lines = lines_of(F.col(text_col))
    kept = F.filter(lines, lambda line, i: F.coalesce(F.getbit(
        F.col("_dropped")[F.floor(i / WORD).cast("int")], (i % WORD).cast("int")), F.lit(0)) == 0)
    some = F.col("_dropped").isNotNull()
    return (joined.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("_kept", F.when(some, kept))
            .withColumn("n_dropped", F.when(some, F.col("n_lines") - F.size("_kept")).otherwise(0).cast("long"))
            .withColumn(text_col, F.when(F.col("_dropped").isNull(), F.col(text_col))
                        .otherwise(F.array_join("_kept", "\n")))
            .drop("_dropped_id", "_dropped", "_kept"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, number of dropped lines and the SHA-256 of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, Workspace(spark, "line-dedup"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
