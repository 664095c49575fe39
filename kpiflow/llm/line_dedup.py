"""Remove runs of lines that repeat anywhere in the corpus.

A run of two or more lines occurs again exactly where all pairs of neighbouring lines in it do. So
pairs are compared: a pair that stands earlier in the corpus is removed, and overlapping pairs add
up to the whole run, whatever its length and the lines around it. The first occurrence of
every line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lines(text: str = "text") -> Column:
    return F.split(text, "\n", -1)


def _without_pairs(lines: Column, gone: Column) -> Column:
    """The lines but for the pairs that begin at the places `gone`, which are in order."""
    begins = F.concat(F.array(F.lit(0)), F.transform(gone, lambda at: at + 2))
    ends = F.concat(gone, F.array(F.size(lines)))
    return F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0)))))


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take runs of two or more lines out of the texts if a smaller id, or an earlier place, has them too.

    Returns all columns of the input with the new text, and removed_lines (int; replaced if the
    input has such a column). Texts keep their other lines as they are; a text that loses all
    is empty. Null texts stay null. Pairs of white space only stay, and so does a pair that
    overlaps its first occurrence. Rows without an id are neither changed nor compared. Other ids
    must be unique; an empty table gives an empty result.

    Pairs are found by a hash and removed only if all pairs of that hash have the same text.
    """
    texts = documents.select(F.col(id_column).alias("id"), _lines(text_column).alias("lines"))
    hashed = (texts.where("id is not null and lines is not null")
              .select("id", F.posexplode(F.transform("lines", lambda line, i: F.xxhash64(line, F.get("lines", i + 1)))),
                      F.size("lines").alias("n"))
              .where("pos < n - 1").select("id", F.col("pos").alias("at"), F.col("col").alias("hash")))
    again = hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    suspects = (hashed.join(again, "hash").groupBy("id")
                .agg(F.collect_list(F.struct("at", "hash")).alias("_suspects")))
    renamed = documents.drop("removed_lines").withColumnRenamed(id_column, "id").withColumnRenamed(text_column, "text")
    marked = renamed.join(suspects, "id", "left")
    pairs = (marked.where("_suspects is not null").select("id", "_suspects", _lines().alias("lines"))
             .select("id", F.explode(F.transform("_suspects", lambda s: F.struct(
                 s["at"].alias("at"), s["hash"].alias("hash"),
                 F.concat_ws("\n", F.get("lines", s["at"]), F.get("lines", s["at"] + 1)).alias("pair")))).alias("p"))
             .select("id", "p.*"))
    firsts = (pairs.groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"), F.min("pair").alias("pair"),
                                        F.max("pair").alias("last"))
              .where((F.col("pair") == F.col("last")) & F.col("pair").rlike(r"\S")).select("hash", "first"))
    removed = (hashed.join(firsts, "hash")
               .where((F.col("id") != F.col("first.id")) | (F.col("at") > F.col("first.at") + 1))
               .groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("_gone")))
    gone, lines, kept = F.col("_gone"), F.col("_lines"), F.col("_kept")
    result = (marked.drop("_suspects").join(removed, "id", "left")
              .withColumn("_lines", F.when(gone.isNotNull(), _lines()))
              .withColumn("_kept", _without_pairs(lines, gone))
              .withColumn("removed_lines", F.when(gone.isNull(), 0).otherwise(F.size(lines) - F.size(kept)))
              .withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))))
    original = {id_column: "id", text_column: "text"}
    return result.select(*(F.col(original.get(c, c)).alias(c) for c in documents.columns if c != "removed_lines"),
                         "removed_lines")


def deduplicated_lines(spark, source_dir: str) -> DataFrame:
    """The documents table without repeated runs of lines."""
    return remove_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
