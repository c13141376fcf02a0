"""The corpus operators applied to the whole tables of a folder.

The folder holds ``documents``, ``labels``, ``pages``, ``benchmark`` and
``embeddings`` as ``<name>.parquet``.  Token files are written under the shared
work folder.  Tokenizer files come from ``tokenizers``, a folder that the
environment variable TOKENIZER_DIR names by default.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (bloom_lm, bpe, contamination, language_id, line_dedup, merkle, minhash,
                           multi_index, ngram_join, spelling, token_files, toxicity, url_rules)
from tidewater.session import new_run_dir

# Which addresses may be used, for the sample pages.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    """The path of a tokenizer file."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int) -> Column:
    """True for the documents that a model is tested on: fold 2 of ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of what they decode to."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    found = bpe.decode(bpe.encode(table(spark, folder, "documents"), ranks), ranks)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as repeated, with a digest of what it keeps."""
    found = line_dedup.dedup_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its address and its aliases' addresses."""
    return url_rules.judge_pages(table(spark, folder, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.ngram_components(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the training documents."""
    found = bloom_lm.score_texts(table(spark, folder, "documents"), ~held_out(7))
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from the documents that are not held out."""
    docs = table(spark, folder, "documents")
    identify = language_id.identifier(docs, language_id.fit(docs.where(~held_out(4))))
    return (docs.select("doc_id", held_out(4).alias("held_out"), identify("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(4)))
    return (docs.select("doc_id", held_out(4).alias("held_out"), toxicity.scorer(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.sentences"))


def token_file_checks(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as compressed token files and check each as read back."""
    path = new_run_dir(spark, "token-files")
    coder = token_files.tokenizer_json(tokenizer_file("byte_bpe_50k.json", tokenizers))
    token_files.write_token_files(table(spark, folder, "documents"), coder, path, end_id=2)
    return token_files.read_token_files(spark, path, with_ids=False).select(
        F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.col("crc32").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in each document, with the edits that they took."""
    return contamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return multi_index.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, checked against a copy of the documents in
    which a seventh of the character counts was changed."""
    docs = table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    altered = [F.col(c).cast("long") + 1 if c == "n_chars" else F.col(c) for c in columns]
    found = merkle.prove_rows(docs, columns, offered=F.when(changed, merkle.digest(altered)))
    siblings = F.flatten(F.transform("path", lambda step: F.array(step["before"], step["after"])))
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        merkle.fold(F.coalesce("offered", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with the commoner words that they may be misspellings
    of.  A 97th of the words in documents lose a letter first, as typing errors do."""
    return spelling.group_variants(spelling.count_words(table(spark, folder, "documents"), typo_every=97))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, found by MinHash, and
    whether it is the one to keep."""
    found = minhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
