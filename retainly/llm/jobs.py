"""Jobs over the text corpus: each reads its whole table from ``base_dir``,
applies one operator of this package and returns its result with the digest
columns that reports and comparisons use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.bpe import decode_ids, encode_texts
from retainly.llm.byte_pairs import decode_by_ranks, encode_by_ranks
from retainly.llm.extraction import with_main_text
from retainly.llm.fingerprint import as_text, likeness, signs, with_fingerprint, with_next
from retainly.llm.language import identify_pages
from retainly.llm.licenses import license_matches
from retainly.llm.negatives import hard_negatives
from retainly.llm.packing import pack_sequences
from retainly.llm.quality import fit_quality, with_quality
from retainly.llm.ranked import best_documents
from retainly.llm.scoring import score_texts
from retainly.llm.search import top_products
from retainly.llm.simhash import near_duplicates

END_OF_DOCUMENT = 1


def read_corpus(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes every document into token ids and decodes them again; returns
    their number and digests of ids and decoded text."""
    path = tokenizer or default_tokenizer()
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, path).drop("text"), path)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents, each closed by an end token, into training
    sequences of at most 2048 tokens; one row per piece."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return packed(docs, tokenizer or default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed(docs: DataFrame, tokenizer: str) -> DataFrame:
    ids = encode_texts(docs, tokenizer, trie=False).drop("text")
    end = F.lit(END_OF_DOCUMENT.to_bytes(4, "little"))
    return pack_sequences(ids.withColumn("ids", F.concat("ids", end)), rows=docs.count())


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints all documents over three-word shingles and links those
    within three bits; a row per document with its component."""
    return near_duplicates(read_corpus(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every document's quality with rules learned from the labelled
    documents. A third of all ids is held out of learning."""
    docs, labels = (read_corpus(spark, base_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = with_quality(docs.select("doc_id", "text"), fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every web page, with the confidence in it."""
    return identify_pages(read_corpus(spark, base_dir, "pages"), ["page_id", "url"])


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints every document and an edited version of it, whose last
    quarter is replaced by the opening of the next document, and compares its
    fingerprint with those of the edited text and of the next document."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = with_next(with_fingerprint(docs), "doc_id", {"text": "next_text", "lanes": "next_lanes"}, parts)
    n, cut = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = pairs.select("doc_id", n.cast("long").alias("n_chars"), "lanes", "next_lanes", F.concat(F.left("text", n - cut), F.left("next_text", cut)).alias("edited"))
    told = with_fingerprint(edited, "edited", "edited_lanes")
    told = told.withColumns({f"{c}_signs": signs(F.col(c)) for c in ("lanes", "edited_lanes", "next_lanes")})
    alike = lambda other: F.when(F.col("lanes") == F.col(other), 1.0).otherwise(likeness(F.col("lanes_signs"), F.col(f"{other}_signs")))
    return told.select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("lanes")).alias("fingerprint"),
        as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        alike("edited_lanes").alias("near_edited"),
        alike("next_lanes").alias("near_next"),
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from nine
    tenths of them, beside that of a unigram model."""
    docs = read_corpus(spark, base_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth."""
    return top_products(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page and its length."""
    pages = with_main_text(read_corpus(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def license_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of a known licence in the documents, with its place."""
    return license_matches(read_corpus(spark, base_dir, "documents"))


def rank_encoding_round_trip(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """Encodes every document by the ranks of a vocabulary and decodes the ids;
    returns their number and digests of ids and decoded bytes."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return decode_by_ranks(encode_by_ranks(docs, path).drop("text"), path).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item, to see
    whether its text or its subject is in the corpus."""
    return best_documents(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, to train an encoder on.
    Every seventh row counts under the next label, which stands for the noise
    in labels that mining has to cope with."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)
