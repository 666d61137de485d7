"""Text classification and topic models that use the full text of clinical notes."""

from datetime import datetime

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    posexplode_outer,
    size,
    struct,
    substring,
    when,
)

from chartfold.functions.text import clean_label
from chartfold.functions.times import time_literal
from chartfold.models.training import train_and_publish, with_prediction
from chartfold.operators.keys import select_non_null, semi_join
from chartfold.plans.links import principal_codes
from chartfold.sinks.store import Store
from chartfold.sources.files import Source, read_table, read_tables
from chartfold.workspace import materialize, spread

NOTE_TYPE_MODEL = "note_type_model"
CODING_MODEL = "diagnosis_coding_model"
TOPIC_MODEL = "note_topic_model"
TOPICS = "note_topics"

# Feature hashing bounds the size of every text model and of each admission's word set.
_NUM_HASH_BUCKETS = 2**14
_WORDS_EXPR = r"regexp_extract_all(lower(note_text), r'\p{L}+', 0)"
_HASH_BUCKET_EXPR = f"pmod(hash(word), {_NUM_HASH_BUCKETS})"
_TOP_WORDS_PER_TOPIC = 8
# Term weight falls with document frequency, reaching 0.5 at this share of notes plus this count.
_ROUTINE_SHARE, _ROUTINE_NOTES = 0.01, 50


def note_type_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Train a note type classifier on labelled notes before ``cutoff`` and score the rest."""
    notes = (
        read_table(spark, source, "note_events")
        .filter("note_text IS NOT NULL")
        .distinct()
    )
    known_type = clean_label(col("note_type")).alias("known_type")
    notes = materialize(notes.select("note_id", "note_time", known_type, "note_text"))
    notes = notes.withColumn("words", expr(_WORDS_EXPR))
    is_before_cutoff = (col("note_time") < time_literal(cutoff)).eqNullSafe(True)
    is_train = is_before_cutoff & col("known_type").isNotNull()

    stages = [
        StringIndexer(inputCol="known_type", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
    ]
    model = train_and_publish(
        Store(spark, target), NOTE_TYPE_MODEL, stages, notes.filter(is_train)
    )
    scored = predict_label(model, notes.filter(~is_train), "predicted_type")
    return scored.select("note_id", "note_time", "known_type", "predicted_type")


def diagnosis_coding_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Train a model to predict an admission's principal diagnosis category from its notes.

    Trains on coded admissions before ``cutoff`` and scores all admissions from then on. Complement
    naive Bayes (Rennie et al., 2003) handles hundreds of highly imbalanced classes. The saved model
    accepts raw notes, and its term weights are computed from the training notes only.
    """
    table_names = ["admission", "note_events", "diagnosis_icd"]
    admission, notes, diagnoses = read_tables(spark, source, table_names).values()
    splits = select_non_null(admission, "admission_id", "admit_time").groupBy(
        "admission_id"
    )
    splits = splits.agg((F.min("admit_time") < time_literal(cutoff)).alias("is_early"))
    categories = principal_codes(diagnoses.filter("icd_version = 10")).select(
        "admission_id", substring("icd_code", 1, 3).alias("known_category")
    )
    collector = _build_word_collector()
    dataset = collector.transform(notes).join(splits, "admission_id")
    dataset = materialize(dataset.join(categories, "admission_id", "left"))

    train_df = dataset.filter("is_early AND known_category IS NOT NULL")
    stages = [
        StringIndexer(inputCol="known_category", outputCol="label"),
        *_build_term_weighting_stages(semi_join(notes, train_df, ["admission_id"])),
        NaiveBayes(modelType="complement"),
    ]
    model = train_and_publish(
        Store(spark, target), CODING_MODEL, stages, train_df, [collector]
    )
    scored = predict_label(
        _drop_word_collector_stage(model),
        dataset.filter("NOT is_early"),
        "predicted_category",
    )
    return scored.select("admission_id", "known_category", "predicted_category")


def note_topics(
    spark: SparkSession, source: Source, target: str | None = None, topics: int = 12
) -> DataFrame:
    """Fit a topic model on the notes and return each topic's ``share`` per admission.

    Runs online LDA on per-admission word sets, and publishes the model and each topic's top words.
    An admission's shares sum to 1 and are uniform if its notes contain no words.
    """
    notes = read_table(spark, source, "note_events")
    collector = _build_word_collector()
    admissions = materialize(spread(collector.transform(notes), "admission_id"))
    store = Store(spark, target)
    stages = [
        *_build_term_weighting_stages(notes),
        LDA(k=topics, maxIter=20, subsamplingRate=0.2, learningOffset=1.0, seed=1),
    ]
    model = train_and_publish(
        store, TOPIC_MODEL, stages, admissions.filter("size(words) > 0"), [collector]
    )
    top_words = _get_top_topic_words(model, notes) if model else [""] * topics
    descriptions = spark.tvf.posexplode(lit(top_words)).toDF("topic", "top_words")
    store.publish({TOPICS: descriptions})

    distribution = vector_to_array("topicDistribution")
    uniform = lit([1 / topics] * topics)
    distribution = when(size("words") > 0, distribution).otherwise(uniform)
    scored = with_prediction(
        admissions,
        _drop_word_collector_stage(model),
        "mix",
        distribution,
        untrained=uniform,
    )
    topic_shares = scored.select(
        "admission_id", posexplode_outer("mix").alias("topic", "share")
    )
    return topic_shares.withColumn("top_words", lit(top_words)[col("topic")])


def predict_label(model: PipelineModel | None, rows: DataFrame, name: str) -> DataFrame:
    """Add the predicted label as column ``name``, using a classifier from this module.

    The input's label column may be missing, null or contain unseen labels.
    """
    if model is None:
        return rows.withColumn(name, lit(None).cast("string"))
    (indexer,) = (
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol=name, labels=indexer.labels
    )
    return PipelineModel(
        [*(s for s in model.stages if s is not indexer), label_decoder]
    ).transform(rows)


def _build_word_collector() -> SQLTransformer:
    """Build a transformer that collects the hashed ``words`` of each admission with note text."""
    return SQLTransformer(
        statement=f"""
            SELECT admission_id, collect_set(string(if(word IS NULL, NULL, {_HASH_BUCKET_EXPR}))) AS words
            FROM __THIS__ LATERAL VIEW OUTER explode(array_distinct({_WORDS_EXPR})) mentions AS word
            WHERE admission_id IS NOT NULL AND note_text IS NOT NULL GROUP BY admission_id"""
    )


def _drop_word_collector_stage(model: PipelineModel | None) -> PipelineModel | None:
    """Drop the model's first stage, to score admissions whose words are already collected."""
    return model and PipelineModel(model.stages[1:])


def _extract_note_words(notes: DataFrame) -> DataFrame:
    """Return a row per distinct word in each note, with the word's hash bucket as ``slot``."""
    words = notes.selectExpr(f"explode(array_distinct({_WORDS_EXPR})) AS word")
    return words.selectExpr("word", f"{_HASH_BUCKET_EXPR} AS slot")


def _build_term_weighting_stages(notes: DataFrame) -> list:
    """Build feature stages that downweight terms with a high document frequency in ``notes``."""
    doc_freqs = np.zeros(_NUM_HASH_BUCKETS)
    for bucket, count in _extract_note_words(notes).groupBy("slot").count().collect():
        doc_freqs[bucket] = count
    weights = 1 / (
        1 + (doc_freqs / (notes.count() * _ROUTINE_SHARE + _ROUTINE_NOTES)) ** 2
    )
    return [
        CountVectorizerModel.from_vocabulary(
            list(map(str, range(_NUM_HASH_BUCKETS))), "words", "present"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(weights), inputCol="present", outputCol="features"
        ),
    ]


def _get_top_topic_words(model: PipelineModel, notes: DataFrame) -> list[str]:
    """Return, per topic, the most frequent word in each of its highest-weighted hash buckets."""
    weights = model.stages[-1].topicsMatrix().toArray()
    top_buckets = np.argsort(-weights, axis=0)[:_TOP_WORDS_PER_TOPIC].T
    occurrences = _extract_note_words(notes).filter(
        col("slot").isin(top_buckets.ravel().tolist())
    )
    word_counts = occurrences.groupBy("slot", "word").count()
    top_words = dict(
        word_counts.groupBy("slot")
        .agg(F.max(struct("count", "word"))["word"])
        .collect()
    )
    return [
        " ".join(top_words[bucket] for bucket in buckets if bucket in top_words)
        for buckets in top_buckets
    ]
