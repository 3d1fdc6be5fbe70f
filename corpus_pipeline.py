"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Filtering stages return rows unchanged, including any extra columns, and every stage returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.exact_dedup import drop_exact_duplicates
from rollbook.llm.execution import stored
from rollbook.llm.mixing import mix_sources, assign_cyclic_weights
from rollbook.llm.queries import SOURCE_WEIGHTS, read_training_labels
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.tables import read_table
from rollbook.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``documents`` and ``labels``.

    Null and empty texts are kept, and duplicate rows get the same prediction. If there are no
    labels, nothing is dropped.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Texts with no words form a cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and number each ``copy``.

    A null source is treated as a separate source, and texts with no words are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
