"""From raw documents to packed training sequences, in stages that are each written before the next reads them.

    spark-submit corpus_pipeline.py FOLDER_OF_TABLES OUTPUT

Bad text goes first, so that later stages handle less; near duplicates follow, then passages that different
documents share, then personal data; what is left is packed.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.llm import jobs, personal_data, quality, repeated_passages, similar_texts
from clearwing.llm.bytes import stored

LEAST_QUALITY = 0.7


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is good with a probability of 0.7 or more."""
    labels = jobs.table(spark, sf_dir, "labels").filter(~jobs.held_out())
    return docs.filter(quality.quality_score(quality.fit_quality(docs, labels)) >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar_texts.one_of_each(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones have."""
    left = repeated_passages.readable(F.col("repeats.kept"))
    return _with_text(docs, repeated_passages.without_repeats(_apart(docs)), left)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    found = _apart(docs).withColumn("found", personal_data.personal_data(docs))
    return _with_text(docs, found, personal_data.masked(F.col("text"), F.col("found")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 4096 tokens, with their ids."""
    return jobs.packed_pieces(docs)


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, with all else in ``row``, so that no column of the documents can clash with an operator's own."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _with_text(docs: DataFrame, changed: DataFrame, text) -> DataFrame:
    """The columns of ``docs`` with another text, and its length where they have one."""
    new = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("new").cast(docs.schema["n_chars"].dataType)
    return changed.select("row", text.alias("new")).select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


STAGES = [
    ("text quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
