"""The corpus operators applied to the tables of a folder, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.decontaminate import benchmark_matches
from logrollup.llm.embedding_dedup import similar_vectors
from logrollup.llm.html_text import extracted_text
from logrollup.llm.mixing import copies_taken, mixing_plan, word_count
from logrollup.llm.nearest_vectors import nearest_vectors
from logrollup.llm.ngram_join import jaccard_groups
from logrollup.llm.passage_dedup import repeated_passages
from logrollup.llm.phrases import collocations
from logrollup.llm.token_counts import token_count
from logrollup.llm.token_files import token_index, write_token_files
from logrollup.llm.toxicity import TOXIC_SCORE, learn_grammar
from logrollup.llm.whitening import whitened
from logrollup.llm.working import in_small_batches, settled
from logrollup.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{tables_dir}/{name}.parquet"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in more than one document."""
    return repeated_passages(_table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label within a cosine of 0.93."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"), 0.93)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by checksum, never take part in learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    grammar = learn_grammar(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), grammar.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by 80 percent or more."""
    return jaccard_groups(_table(spark, tables_dir, "documents"), 80)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, tables_dir, "documents")
    sized = settled(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(1.0).alias("preference")))
    taken = copies_taken(sized, mixing_plan(sized))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    docs = _table(spark, tables_dir, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), token_count(F.col("text"), default_tokenizer()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document written to files, and where each document lies in them."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), folder, default_tokenizer())
    return token_index(spark, folder)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened principal components of every embedding."""
    found = whitened(_table(spark, tables_dir, "embeddings"), 8)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of two or three words that stand out in each language."""
    return collocations(_table(spark, tables_dir, "documents"), longest=3, least=10, top=2000)
