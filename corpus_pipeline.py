"""Prepare a training corpus: from raw documents to token files, stage by stage.

Every stage takes (spark, docs, tables_dir) and works on all that the one before it kept. Between
stages the documents are written as Parquet and read again, so a lost executor never costs more than
the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.decontaminate import remove_contaminated
from logrollup.llm.mixing import mix_sources
from logrollup.llm.ngram_join import jaccard_groups
from logrollup.llm.queries import default_tokenizer
from logrollup.llm.token_files import token_index, write_token_files
from logrollup.llm.toxicity import remove_toxic
from logrollup.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, by a grammar learned from the labels table."""
    return remove_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group whose word n-grams overlap by 80 percent or more."""
    groups = jaccard_groups(docs, 80)
    repeats = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any item of the benchmark table."""
    return remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents; returns where each document lies in them."""
    folder = new_run_dir(spark, "corpus-tokens")
    write_token_files(docs.select("doc_id", "text"), folder, default_tokenizer())
    return token_index(spark, folder).withColumn("folder", F.lit(folder))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of similar documents", drop_similar),
    ("drop benchmark leaks", drop_contaminated),
    ("mix sources", mix),
    ("write token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        folder = new_run_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
