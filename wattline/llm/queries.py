"""The corpus operators over stored tables: each takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bpe, collocations, filter_audit, neighbours, packing, passages, quality, simhash, suffix_dedup, token_files, toxicity, warc
from wattline.llm.encoding import tokenizer_file
from wattline.session import run_folder

#: The word tokenizer and its number of ids, special ones included.
WORD_TOKENIZER, WORD_IDS = "word_bpe_49k.json", 49_408
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as bit-packed token files and describes each from the files."""
    written = token_files.write_token_files(
        _table(spark, folder, "documents"), run_folder(spark, "token-files"), tokenizer_file(WORD_TOKENIZER), WORD_IDS, end_id=1)
    return token_files.read_token_files(written, token_files.digests, token_files.DIGESTS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of at most 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), end_id=0)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes all documents with the tokenization automaton."""
    return bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), digests=True)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures all documents and says which pass the quality rules."""
    return quality.judge(_table(spark, folder, "documents")).select("row.doc_id", "*").drop("row")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Learns toxicity from the labelled documents and scores all documents."""
    docs = _table(spark, folder, "documents")
    scored = toxicity_chain(spark, docs, folder).score(docs)
    return scored.select("row.doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= toxicity.TOXIC_FROM).alias("toxic"))


def toxicity_chain(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityChain:
    """The chain learnt from ``docs`` and the stored labels: low quality first, then toxicity."""
    labels = _table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents by SimHash fingerprints at most two bits apart."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, distance=2)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC files and describes each record as read from them."""
    written = warc.write_archives(_table(spark, folder, "pages"), run_folder(spark, "web-archive"))
    return warc.read_archives(written, with_html=False).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings to every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without the 100-byte strings seen earlier."""
    rows = suffix_dedup.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What every order of five document filters would keep and lose, per language."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without any run of 35 words that occurs twice."""
    rows = passages.without_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
