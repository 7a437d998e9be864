"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
including any extra ones. Null or empty text fails the rules as too short; null ids, languages and
sources pass through; duplicate rows are reduced to one. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from backthen.llm import discriminant, jaccard, packing, queries, rules, surrogates
from backthen.llm.runtime import workspace
from backthen.stores.scratch import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quadratic discriminant on the labelled documents and filter by its quality score."""
    model = queries.fit_quality_model(
        spark, sf_dir, discriminant.measure_documents(docs)
    )
    return discriminant.filter_by_quality_score(docs, model, queries.QUALITY_THRESHOLD)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, using the standard policy."""
    return rules.filter_by_policy(docs, rules.STANDARD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with surrogate values and recompute `n_chars`."""
    pseudonymised_df = surrogates.replace_personal_data(
        docs, queries.get_surrogate_key(spark)
    )
    return pseudonymised_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing.pack_documents(docs, queries.SEQUENCE_WORDS)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_rules),
    ("near_duplicates", deduplicate),
    ("personal_data", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with workspace(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
