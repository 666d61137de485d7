"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the source table directory. All stages but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from chartfold.llm import bpe, exact_duplicates, mixing, near_duplicates, quality
from chartfold.llm.jobs import SOURCE_WEIGHTS, standard_vocabulary, trusted_documents
from chartfold.llm.tasks import checkpoint_and_free_shuffles
from chartfold.sources.files import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all with null or blank text."""
    model = quality.fit_quality_model(docs, trusted_documents(spark, sf_dir))
    return quality.filter_by_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its share of the word budget.

    At most one document per source is truncated to meet the budget exactly. Blank texts are dropped.
    """
    mixed_df = mixing.mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), epoch=None
    )
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they round-trip. Null text is treated as empty."""
    vocabulary = standard_vocabulary()
    return bpe.encode_and_decode(
        docs.select("doc_id", "source", "text"), vocabulary
    ).select(
        "doc_id",
        "source",
        col("tokens.ids").alias("token_ids"),
        size("tokens.ids").cast("long").alias("n_tokens"),
        (col("tokens.decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs
