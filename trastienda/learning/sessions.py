"""Predict the probability that a web session ends in a purchase, using only its first event."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    get,
    lit,
    lower,
    struct,
    substring_index,
    when,
)

from trastienda.functions.retail import referrer_host
from trastienda.functions.times import day_of
from trastienda.learning.classifier import predict_class_probabilities
from trastienda.scratch import checkpoint
from trastienda.tables.feeds import PURCHASE

HOLDOUT_DAYS = 28

# Features are hashed into a vector of this size, which bounds model size regardless of cardinality.
_NUM_HASH_FEATURES = 2**12


def predict_purchases(events: DataFrame) -> DataFrame:
    """Return each session with its purchase probability and actual outcome (`compra`).

    Sessions from the last 28 days are held out as the test set. The rest are aggregated into counts
    by features and label, so the model is trained on far fewer rows than there are sessions.
    """
    valid_events = events.dropna(subset=["session_id", "ts"])
    first_event = col("first")
    features = {
        "kind": first_event["event_type"],
        "device": first_event["device"],
        "origin": coalesce(
            referrer_host(first_event["referrer"]), lower(first_event["referrer"])
        ),
        "section": substring_index(first_event["page"], "/", 2),
        "signed_in": first_event["user_id"].isNotNull(),
    }
    event = struct("ts", "event_type", "device", "referrer", "page", "user_id")
    sessions = checkpoint(
        valid_events.groupBy("session_id")
        .agg(
            F.min(event).alias("first"),
            F.max(when(col("event_type") == PURCHASE, col("ts"))).alias(
                "last_purchase"
            ),
        )
        .select(
            "session_id",
            first_event["ts"].alias("inicio"),
            coalesce(col("last_purchase") > first_event["ts"], lit(False)).alias(
                "compra"
            ),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    age_days = datediff(sessions.agg(day_of(F.max("inicio"))).scalar(), "inicio")
    sessions = sessions.withColumn(
        "conjunto", when(age_days < HOLDOUT_DAYS, "test").otherwise("train")
    )
    train_counts = checkpoint(
        sessions.filter(col("conjunto") == "train")
        .groupBy(*features, col("compra").cast("int").alias("label"))
        .count()
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    predictions = predict_class_probabilities(
        hasher.transform(train_counts),
        hasher.transform(sessions),
        family="binomial",
        weightCol="count",
        regParam=1e-3,
        standardization=False,
        tol=1e-4,
    )
    probability = get("chances", 1).alias("probabilidad")
    return predictions.select("session_id", "inicio", "conjunto", "compra", probability)
