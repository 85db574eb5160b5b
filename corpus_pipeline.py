"""Prepare a table of documents for language-model training, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps with
the columns of ``documents``; the last one returns their tokens. ``run`` writes
every stage's result as Parquet below ``spark.checkpoint.dir`` and reads it again,
so a lost executor never reaches back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.llm import stages
from wordloom.session import scratch_path
from wordloom.sources.tables import table_path

STAGES = [
    ("quality", stages.keep_good_documents),
    ("near duplicates", stages.keep_one_of_similar),
    ("repeated passages", stages.cut_repeated_passages),
    ("benchmark leaks", stages.drop_leaked_documents),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    path = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
