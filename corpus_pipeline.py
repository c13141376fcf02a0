"""From raw documents to token ids: the steps that clean a training corpus.

Each step takes all documents that the one before kept, as written to storage,
and all but the last return them with the columns they came with.  Documents with a null or
empty text pass every step; repeated rows pass or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, contamination, line_dedup, ngram_join, toxicity
from tidewater.llm.queries import table, tokenizer_file
from tidewater.operators.common import bounded_broadcast
from tidewater.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic, judged by a model of the labelled ones."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.scorer(model)("text")["score"] < 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that earlier documents have too.

    Of near copies the first document stays, so what they share must stay there."""
    found = line_dedup.dedup_lines(docs, keep_last=False)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies."""
    copies = ngram_join.ngram_components(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(bounded_broadcast(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return contamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, decoded): token ids, and the bytes that they decode to."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    # Stored in between, so that no task runs the workers of both at once.
    path = new_run_dir(spark, "token-ids")
    bpe.encode(docs, ranks, block_bytes=4 << 20).write.parquet(path)
    return bpe.decode(spark.read.parquet(path), ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the documents, each written before the next one reads it."""
    path = new_run_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, step) in enumerate(STAGES):
        step(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
