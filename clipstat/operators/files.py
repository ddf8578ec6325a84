"""Bronze file catalogue: discovery, per-file rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.functions.paths import is_json_name, year_from_path
from clipstat.sources.bronze import parse_array_content, split_line_files, strip_bom


def discover_json_files(array_files: DataFrame, items: DataFrame) -> DataFrame:
    """Every ``*.json`` bronze path of both layouts with its layout, size and row count."""
    arrays = array_files.select("path", F.lit("array").alias("layout"), F.col("length").alias("bytes"),
                                F.lit(None).cast("long").alias("rows"))
    lines = (items.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
             .select("path", F.lit("lines").alias("layout"), F.lit(None).cast("long").alias("bytes"), "rows"))
    return arrays.unionByName(lines).where(is_json_name(F.col("path")))


def path_reason(path) -> F.Column:
    """Why silver skips a file because of its path, or NULL."""
    year = year_from_path(path)
    return (F.when(~is_json_name(path), F.lit("not_json_name"))
            .when(year.isNull(), F.lit("no_year"))
            .when(year == 0, F.lit("year_zero")))


def array_file_reason(path, content) -> F.Column:
    """Why an array file yields no items, or NULL when it yields some."""
    text = strip_bom(content)
    parsed = parse_array_content(content)
    return F.coalesce(path_reason(path),
                      F.when(text == "", F.lit("empty"))
                      .when(parsed.isNull(), F.lit("invalid_json"))
                      .when(F.size(parsed) == 0, F.lit("no_items")))


def bronze_file_rejects(array_files: DataFrame | None, items: DataFrame | None) -> DataFrame:
    """Files of either layout that give no silver rows, with the first reason that applies.

    Either input may be None when only one layout is processed.
    """
    parts = []
    if array_files is not None:
        parts.append(array_files.select("path", F.lit("array").alias("layout"),
                                        array_file_reason(F.col("path"), F.col("content")).alias("reason")))
    if items is not None:
        parts.append(items.select(F.col("source_file").alias("path")).distinct().select(
            "path", F.lit("lines").alias("layout"), path_reason(F.col("path")).alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("reason").isNotNull())


def quarantined_lines(items: DataFrame) -> DataFrame:
    """Bronze JSON Lines rows that silver skips, each with the reason its file is skipped."""
    return (items.select("source_file", "pos", "landed_at", "id",
                         path_reason(F.col("source_file")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def rejected_lines(line_files: DataFrame) -> DataFrame:
    """(path, pos, reason, line): the lines of whole JSON Lines files that silver skips, with the first reason.

    All lines of a file with an unusable path are listed, well-formed or not.
    """
    reason = F.coalesce(path_reason(F.col("path")), F.col("problem"))
    return split_line_files(line_files).select("path", "pos", reason.alias("reason"), "line").where("reason IS NOT NULL")


def rejected_rows_and_lines(items: DataFrame, line_files: DataFrame) -> DataFrame:
    """Skipped lines of both kinds of input, each with its ``source``: landed item rows and whole files.

    Landed rows have no text left, so their ``line`` is null; copies of a row count once.
    """
    rows = (items.select(F.col("source_file").alias("path"), "pos", path_reason(F.col("source_file")).alias("reason"))
            .where("reason IS NOT NULL").distinct())
    return (rows.select(F.lit("bronze_items").alias("source"), "path", "pos", "reason",
                        F.lit(None).cast("string").alias("line"))
            .unionByName(rejected_lines(line_files).withColumn("source", F.lit("bronze_line_files"))))
