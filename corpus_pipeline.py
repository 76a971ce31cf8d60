"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
works on all documents that the step before it kept; all but the last return
the columns of ``documents``. :func:`run` writes every step's result before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.jobs import default_tokenizer, packed, read_corpus
from retainly.llm.language import identify
from retainly.llm.quality import fit_quality, with_quality
from retainly.llm.simhash import near_duplicates
from retainly.llm.storage import written

MIN_QUALITY = 0.5
MIN_LANGUAGE_CONFIDENCE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score is under ``MIN_QUALITY``. The rules
    are learned from those documents that are labelled."""
    model = fit_quality(docs, read_corpus(spark, sf_dir, "labels"))
    scored = with_quality(docs, model, out="_quality")
    # Observing also keeps the filter above the score; pushed into it, the filter
    # would compute the text statistics anew for every rule.
    scored = scored.observe("quality", F.count("*").alias("documents"), F.avg("_quality").alias("mean_quality"))
    return scored.where(F.col("_quality") >= MIN_QUALITY).drop("_quality")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: those without letters,
    and those where text, declared language and source leave the most probable
    one under ``MIN_LANGUAGE_CONFIDENCE``. Where no document declares a language
    there is none to choose from, and all texts with letters stay."""
    row = F.xxhash64("doc_id", "text")
    letters = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
    told = identify(docs.withColumns({"_row": row, "_letters": letters}), F.col("text"), F.col("lang"), F.lit(None).cast("string"), F.col("source"), ["_row", "_letters"])
    known = F.col("_letters") & (F.col("language").isNull() | (F.col("confidence") >= MIN_LANGUAGE_CONFIDENCE))
    rejected = written(told.where(~known).select("_row").distinct(), "unknown-language")
    return docs.join(rejected, row == F.col("_row"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered, doc="_row")
    copies = written(groups.where("_row != component_id").select("_row"), "copies")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences; a row per piece."""
    return packed(docs.select("doc_id", "text"), default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
