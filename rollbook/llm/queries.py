"""Report queries that run the corpus operators on full tables with default settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, size

from rollbook.llm.decontamination import find_contamination
from rollbook.llm.exact_dedup import exact_duplicates, sha256
from rollbook.llm.extraction import extract_text, label_by_markup, learn_weights
from rollbook.llm.mixing import plan_mix, assign_cyclic_weights
from rollbook.llm.quality import fit_quality, score_quality
from rollbook.llm.simhash import near_duplicates
from rollbook.llm.substrings import remove_repeats
from rollbook.llm.tables import read_table
from rollbook.llm.toxicity import fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)


def load_definition(name: str) -> str:
    """Load the reference DuckDB SQL for a query. It defines the result and need not scale."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set reserved for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristic labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs)).select(
        "doc_id", "keep", "score", "weak_label"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining text."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    digest = sha256(col("kept_text")).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, most indicative terms and nearest examples."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    held_out = is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "terms", "evidence")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing the matches and their edit distances."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    result = find_contamination(docs, benchmark)
    return result.select(
        "doc_id", "contaminated", size("matches").alias("n_matches"), "matches"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    groups = exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with weights learned from pages whose markup identifies it."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_text(pages, learn_weights(label_by_markup(pages)))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing by ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
