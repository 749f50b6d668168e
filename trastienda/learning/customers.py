"""Customer segmentation from purchase behaviour, both supervised (CRM labels) and unsupervised."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    when,
)

from trastienda.functions.money import safe_divide
from trastienda.learning.classifier import predict_class_probabilities
from trastienda.reports.customers import buying_habits
from trastienda.reports.products import catalog
from trastienda.scratch import checkpoint
from trastienda.tables.star import ASSIGNED_SEGMENTS

# Labelled customers whose id is divisible by this value form the test set.
HOLDOUT_MODULUS = 5


def predict_segments(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Predict each buyer's most likely CRM segment and its probability (`confianza`).

    `conjunto` is the customer's split: `train`, `test` or `unlabelled` (no assigned segment). The
    segment stored on sales is never used.
    """
    segments = lit(list(ASSIGNED_SEGMENTS))
    actual_segment = when(col("segmento").isin(*ASSIGNED_SEGMENTS), col("segmento"))
    split = (
        when(actual_segment.isNull(), "unlabelled")
        .when(col("id_cliente") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    profiles = _build_purchase_profiles(sales, products).join(
        customers, "id_cliente", "left"
    )
    examples = checkpoint(
        profiles.select(
            "id_cliente",
            split.alias("conjunto"),
            actual_segment.alias("segmento_real"),
            array_to_vector(_profile_features()).alias("features"),
        )
    )
    train_df = examples.filter(col("conjunto") == "train").withColumn(
        "label", array_position(segments, col("segmento_real")) - 1
    )
    max_probability = array_max("chances")
    scored = predict_class_probabilities(
        train_df, examples, family="multinomial", regParam=1e-3, tol=1e-3
    )
    return scored.select(
        "id_cliente",
        "conjunto",
        "segmento_real",
        segments[array_position("chances", max_probability) - 1].alias(
            "segmento_predicho"
        ),
        max_probability.alias("confianza"),
    )


def cluster_customers(
    sales: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on their RFM metrics, adding the distance to the centroid.

    The three metrics from `buying_habits` are log-transformed and standardized so none dominates.
    """
    rfm = checkpoint(buying_habits(sales))
    log_features = [
        log1p(greatest(name, lit(0))) for name in ("recencia", "frecuencia", "monto")
    ]
    num_customers, means, stddevs = rfm.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not num_customers:
        return rfm.withColumns({"grupo": lit(0), "distancia": lit(0.0)})

    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = rfm.withColumn("features", array_to_vector(array(scaled_features)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="grupo"
    ).fit(features_df)
    clustered = model.transform(features_df)
    centroids = clustered.groupBy("grupo").agg(
        array(*map(avg, scaled_features)).alias("centre")
    )
    squared_diffs = [
        (feature - col("centre")[i]) ** 2 for i, feature in enumerate(scaled_features)
    ]
    return clustered.join(broadcast(centroids), "grupo").select(
        *rfm.columns, "grupo", sqrt(sum(squared_diffs)).alias("distancia")
    )


def _build_purchase_profiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales per customer, using exact totals so the result is independent of row order."""
    is_full_price = col("precio_unitario") >= col("precio_sugerido")
    return (
        sales.dropna(subset=["id_cliente"])
        .join(catalog(products), "id_producto", "left")
        .groupBy("id_cliente")
        .agg(
            count("*").alias("sales"),
            count_distinct("fecha_venta").alias("days"),
            F.sum("cantidad").alias("units"),
            F.sum("total_venta").alias("spend"),
            count_if(is_full_price).alias("full_price_sales"),
            F.min("fecha_venta").alias("first_day"),
            F.max("fecha_venta").alias("last_day"),
        )
        .withColumn("today", sales.agg(F.max("fecha_venta")).scalar())
    )


def _profile_features() -> Column:
    """Build the feature array from a customer's purchase volume, recency and tenure."""
    tenure = datediff("today", "fecha_registro")
    numeric_features = [
        *map(col, ("sales", "days", "units", "spend")),
        safe_divide("units", "sales"),
        safe_divide("full_price_sales", "sales"),
        datediff("today", "first_day"),
        datediff("today", "last_day"),
        tenure,
    ]
    tenure_flags = [tenure.isNull(), *(tenure < days for days in (90, 180, 365))]
    return array(
        *(log1p(greatest(feature, lit(0))) for feature in numeric_features),
        *(when(flag, 1.0).otherwise(0.0) for flag in tenure_flags),
    )
