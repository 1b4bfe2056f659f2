"""Client session classifiers for purchase propensity and bot detection."""

import logging

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.catalog import batch_job, query
from clickflow.functions.agents import is_bot_user_agent
from clickflow.functions.fields import is_shared_user, is_type, sku
from clickflow.operators.events import exclude_bots, build_session_timeline
from clickflow.operators.timeline import running_row_number, previous
from clickflow.rules import (
    ADD_TO_CART,
    CHECKOUT,
    DEFAULT_CUTOFF_MS,
    PAGE_VIEW,
    SEARCH,
    SECOND_MS,
)
from clickflow.schemas import EVENT_SCHEMA
from clickflow.session import truncate_lineage, new_work_dir
from clickflow.sources.tables import read_events, read_rows

INITIAL_EVENT_COUNT = 5


def build_conversion_examples(events: DataFrame) -> DataFrame:
    """Build one labelled example per session with at least five events.

    Features come from the first five events. The label is whether any later event is a checkout.
    """
    timeline = build_session_timeline(
        events,
        "event_type",
        "server_timestamp",
        "user_id",
        sku().isNotNull().alias("has_sku"),
    )
    session_events = timeline.add(step=running_row_number()).rows()
    is_initial = F.col("step") <= INITIAL_EVENT_COUNT
    initial_duration_ms = F.max(F.when(is_initial, F.col("client_timestamp"))) - F.min(
        "client_timestamp"
    )
    features = [
        *(
            F.count_if(is_initial & is_type(event_type))
            for event_type in (SEARCH, ADD_TO_CART, CHECKOUT)
        ),
        *(
            F.max(is_initial & is_type(event_type))
            for event_type in (SEARCH, ADD_TO_CART)
        ),
        F.max((F.col("step") == INITIAL_EVENT_COUNT) & is_type(ADD_TO_CART)),
        F.count_if(is_initial & F.col("has_sku")),
        F.max(is_initial & is_shared_user()),
        F.log1p(initial_duration_ms),
    ]
    return _build_examples(
        session_events,
        features,
        F.max(~is_initial & is_type(CHECKOUT)),
        INITIAL_EVENT_COUNT,
    )


def build_bot_examples(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Build event rate, regularity and type distribution features per session, labelled by bot user agent.

    No feature uses the user agent, IP address or an ID, so the model generalizes to undeclared bots.
    """
    timeline = build_session_timeline(
        events,
        "event_type",
        "server_timestamp",
        sku().isNotNull().alias("has_sku"),
        is_bot_user_agent().alias("declared"),
    )
    session_events = timeline.add(
        previous_ts=previous(F.col("client_timestamp"))
    ).rows()
    gap_ms = F.col("client_timestamp") - F.col("previous_ts")
    features = [
        F.count("*"),
        *(
            agg_func(F.log1p(gap_ms))
            for agg_func in (F.min, F.avg, F.max, F.stddev_pop)
        ),
        F.avg((gap_ms < SECOND_MS).cast("int")),
        *(
            F.avg(is_type(event_type).cast("int"))
            for event_type in (PAGE_VIEW, SEARCH, ADD_TO_CART, CHECKOUT)
        ),
        F.avg(F.col("has_sku").cast("int")),
    ]
    return _build_examples(session_events, features, F.max("declared"), min_events)


def _build_examples(
    session_events: DataFrame, features: list[Column], label: Column, min_events: int
) -> DataFrame:
    sessions = session_events.groupBy("session_id").agg(
        F.array(*(feature.cast("double") for feature in features)).alias("values"),
        label.alias("label"),
        F.max("server_timestamp").alias("last_arrival"),
        F.count("*").alias("events"),
    )
    return sessions.filter(F.col("events") >= min_events).drop("events")


def train_and_score(
    examples: DataFrame, classifier: Estimator, cutoff_ms: int, model_path: str
) -> DataFrame:
    """Train on sessions that ended before the cutoff, save the model, and score the rest with the reloaded model."""
    examples = truncate_lineage(examples)
    is_training = F.col("last_arrival") < cutoff_ms
    training_data = examples.filter(is_training).select(
        array_to_vector("values").alias("features"), F.col("label").cast("double")
    )
    if training_data.isEmpty():
        logging.getLogger(__name__).warning(
            "no session ended before the cutoff: all score 0.5, and no model is saved"
        )
        return examples.select("session_id", "label", F.lit(0.5).alias("score"))
    model = classifier.fit(training_data)
    model.save(model_path)
    return score(examples.filter(~is_training), type(model).load(model_path))


def score(examples: DataFrame, model: Transformer) -> DataFrame:
    """Return each session's positive class probability.

    Computed as 1 - P(class 0), because a model trained without positive examples has only class 0.
    """
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("values"))
    )
    return predictions.select(
        "session_id", "label", (1 - vector_to_array("probability")[0]).alias("score")
    )


@batch_job
def score_buyers(spark: SparkSession, events: str, model_path: str) -> DataFrame:
    """Score new sessions with a model saved by ``purchase_propensity``."""
    return score(
        build_conversion_examples(exclude_bots(read_rows(spark, events, EVENT_SCHEMA))),
        LogisticRegressionModel.load(model_path),
    )


@batch_job
def score_bots(spark: SparkSession, events: str, model_path: str) -> DataFrame:
    """Score new sessions with a model saved by ``behaviour_bot_classifier``."""
    return score(
        build_bot_examples(read_rows(spark, events, EVENT_SCHEMA)),
        RandomForestClassificationModel.load(model_path),
    )


@query
def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = DEFAULT_CUTOFF_MS,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each session's conversion probability from its first five events."""
    examples = build_conversion_examples(exclude_bots(read_events(spark, data_dir)))
    classifier = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    return train_and_score(
        examples,
        classifier,
        cutoff_ms,
        model_path or new_work_dir(spark, "propensity_model"),
    )


@query
def behaviour_bot_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = DEFAULT_CUTOFF_MS,
    model_path: str | None = None,
) -> DataFrame:
    """Score how closely each session's behaviour resembles that of self-declared bots."""
    examples = build_bot_examples(read_events(spark, data_dir))
    # Use feature subsampling only, since bootstrapping rows would make the model depend on the partitioning.
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=5, minInstancesPerNode=3, bootstrap=False, seed=1
    )
    return train_and_score(
        examples, classifier, cutoff_ms, model_path or new_work_dir(spark, "bot_model")
    )
