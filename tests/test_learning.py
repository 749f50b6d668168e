"""Tests that the models beat naive baselines on held-out data, without data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, left, lit, when

from tests.support.comparison import assert_matches_sql
from tests.support.frames import make_df, values
from trastienda.learning.anomalies import score_sales, detect_suspicious_sales
from trastienda.learning.customers import cluster_customers, predict_segments
from trastienda.learning.demand import forecast_store_demand
from trastienda.learning.product_groups import cluster_products
from trastienda.learning.recommendations import (
    POPULARITY_PRIOR_WEIGHT,
    rank_unpurchased_products,
    recommend_and_evaluate,
)
from trastienda.learning.sessions import predict_purchases
from trastienda.sources.parquet import read_table, read_tables
from trastienda.tables.feeds import WEB_FEED
from trastienda.tables.star import ASSIGNED_SEGMENTS, CUSTOMERS, PRODUCTS, SALES, STORES

DAY = date(2025, 1, 1)


@pytest.fixture(scope="module")
def large(data) -> str:
    return str(data / "sf0.1")


@pytest.fixture(scope="module")
def medium(data) -> str:
    return str(data / "sf0.01")


def local(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def purchase(sale_id: int, customer_id: int) -> tuple:
    return sale_id, DAY, 1, customer_id, "P", 1, Decimal("3.30"), Decimal("3.30")


def test_segment_predictions_beat_majority_class_baseline(spark, large):
    predictions_pdf = local(
        predict_segments(*read_tables(spark, large, SALES, CUSTOMERS, PRODUCTS))
    )
    test_pdf = predictions_pdf[predictions_pdf.conjunto == "test"]
    majority_class = predictions_pdf[
        predictions_pdf.conjunto == "train"
    ].segmento_real.mode()[0]
    accuracy = (test_pdf.segmento_predicho == test_pdf.segmento_real).mean()
    assert accuracy >= (test_pdf.segmento_real == majority_class).mean() + 0.05
    assert predictions_pdf.segmento_predicho.isin(ASSIGNED_SEGMENTS).all()
    assert predictions_pdf.confianza.between(0.25, 1).all()


def test_segment_predictions_ignore_test_labels_and_stored_segments(spark, medium):
    sales_df, customers_df, products_df = read_tables(
        spark, medium, SALES, CUSTOMERS, PRODUCTS
    )
    label = when(col("id_cliente") % 5 == 0, "vip").otherwise(col("segmento"))
    altered_inputs = sales_df.drop("segmento_cliente"), customers_df.withColumn(
        "segmento", label
    )
    columns = ("id_cliente", "segmento_predicho", "confianza")
    expected = values(predict_segments(sales_df, customers_df, products_df), *columns)
    assert values(predict_segments(*altered_inputs, products_df), *columns) == expected


@pytest.mark.parametrize("label", [None, "vip", "nuevo"])
def test_segment_predictions_handle_single_class_or_no_training_labels(spark, label):
    sales_df = make_df(spark, SALES, purchase(1, 1), purchase(2, 5), purchase(3, 6))
    customers_df = make_df(
        spark, CUSTOMERS, (1, None, None, label), (5, None, None, "regular")
    )
    predictions_df = predict_segments(sales_df, customers_df, make_df(spark, PRODUCTS))
    assert (
        values(predictions_df, "segmento_predicho", "confianza")
        == [(label, label and 1.0)] * 3
    )


def test_clusters_have_low_inertia_and_exact_centroid_distances(spark, medium):
    clustered_df = cluster_customers(read_table(spark, medium, SALES))
    assert_matches_sql(
        clustered_df.drop("grupo", "distancia").toArrow(), "buying_habits", medium
    )
    pdf = local(clustered_df)
    features = np.log1p(
        pdf[["recencia", "frecuencia", "monto"]].to_numpy(float).clip(0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.grupo == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    assert np.allclose(pdf.distancia, distances[np.arange(len(pdf)), pdf.grupo])
    assert (distances.argmin(axis=1) == pdf.grupo).mean() >= 0.95
    assert (pdf.distancia**2).sum() <= 0.35 * (features**2).sum()


def test_identical_customers_form_one_cluster(spark):
    clustered_df = cluster_customers(
        make_df(spark, SALES, *(purchase(n, n) for n in range(30)))
    )
    [(_, distance)] = set(values(clustered_df, "grupo", "distancia"))
    assert distance == 0


def test_forecast_beats_store_average_baseline(spark, large):
    forecast_pdf = local(forecast_store_demand(read_table(spark, large, SALES)))
    mae = (forecast_pdf.unidades_previstas - forecast_pdf.unidades_reales).abs().mean()
    assert (
        mae
        <= 0.95
        * (forecast_pdf.unidades_base - forecast_pdf.unidades_reales).abs().mean()
    )


def test_forecast_covers_known_stores_without_leaking_horizon_data(
    spark, awkward_folder
):
    sales_df = read_table(spark, awkward_folder, SALES)
    rows = values(sales_df, "fecha_venta", "id_tienda", "cantidad")
    horizon_start = rows[-1][0] - timedelta(days=14)
    daily_units, training_units = Counter(), Counter()
    for day, store, units in rows:
        daily_units[store, day] += units
        if day < horizon_start:
            training_units[store] += units

    forecast_df = forecast_store_demand(sales_df)

    assert values(forecast_df.drop("unidades_previstas")) == [
        (store, day, daily_units[store, day], units / (horizon_start - rows[0][0]).days)
        for store, units in sorted(training_units.items())
        for day in (horizon_start + timedelta(days=offset) for offset in range(14))
    ]
    assert min(values(forecast_df, "unidades_previstas")) >= 0
    altered_quantity = when(col("fecha_venta") >= horizon_start, 999).otherwise(
        col("cantidad")
    )
    rerun_df = forecast_store_demand(sales_df.withColumn("cantidad", altered_quantity))
    assert values(rerun_df.drop("unidades_reales")) == values(
        forecast_df.drop("unidades_reales")
    )


@pytest.mark.parametrize("tables", ["medium", "awkward_folder"])
def test_recommendations_rank_unpurchased_products_without_leakage(
    request, spark, tables
):
    sales_df = read_table(spark, request.getfixturevalue(tables), SALES)
    pdf = local(sales_df)
    cutoff = pdf.fecha_venta.max() - timedelta(days=28)
    pdf = local(sales_df.where("cantidad > 0 AND id_cliente IS NOT NULL"))
    train_purchases, test_purchases = (
        split_pdf.groupby("id_cliente").id_producto.agg(set).to_dict()
        for split_pdf in (pdf[pdf.fecha_venta <= cutoff], pdf[pdf.fecha_venta > cutoff])
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations_df = recommend_and_evaluate(sales_df)

    recs_by_customer = dict(
        list(local(recommendations_df).sort_values("puesto").groupby("id_cliente"))
    )
    assert recs_by_customer.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for customer, recs_pdf in recs_by_customer.items():
        candidates = [
            product
            for product in best_sellers
            if product not in train_purchases[customer]
        ]
        test_products = test_purchases.get(customer, set())
        assert list(recs_pdf.puesto) == list(range(1, min(5, len(candidates)) + 1))
        assert (
            recs_pdf.id_producto.is_unique
            and recs_pdf.id_producto.isin(candidates).all()
        )
        assert recs_pdf.puntaje.is_monotonic_decreasing
        assert list(recs_pdf.acierto) == list(recs_pdf.id_producto.isin(test_products))
        hits += recs_pdf.acierto.sum()
        baseline_hits += len(test_products.intersection(candidates[:5]))
    assert hits > baseline_hits or tables == "awkward_folder"
    altered_product = when(col("fecha_venta") > cutoff, "other").otherwise(
        col("id_producto")
    )
    rerun_df = recommend_and_evaluate(
        sales_df.withColumn("id_producto", altered_product)
    )
    assert values(rerun_df.drop("acierto")) == values(
        recommendations_df.drop("acierto")
    )


def test_purchase_predictions_meet_auc_target_using_only_session_start_events(
    spark, large
):
    events_df = read_table(spark, large, WEB_FEED)
    predictions_df = predict_purchases(events_df)
    test_pdf = local(predictions_df.where("conjunto = 'test'"))
    positives = test_pdf.compra.sum()
    mann_whitney_u = (
        test_pdf.probabilidad.rank()[test_pdf.compra].sum()
        - positives * (positives + 1) / 2
    )
    assert mann_whitney_u / (positives * (len(test_pdf) - positives)) >= 0.6
    assert (test_pdf.inicio.max().date() - test_pdf.inicio.min().date()).days == 27

    truncated_df = events_df.join(predictions_df, "session_id").where(
        "conjunto = 'train' OR ts = inicio"
    )
    rerun_df = predict_purchases(truncated_df.select(events_df.columns))
    assert values(rerun_df.drop("compra")) == values(predictions_df.drop("compra"))


@pytest.mark.parametrize(
    "later_event, chance", [(None, None), ("page_view", 0), ("purchase", 1)]
)
def test_purchase_predictions_handle_single_class_or_no_training_data(
    spark, later_event, chance
):
    train_events = [
        ("page_view", datetime(2025, 1, 1), "old"),
        (later_event, datetime(2025, 1, 2), "old"),
    ]
    events = [
        ("purchase", datetime(2025, 3, 1), "new"),
        *(train_events if later_event else []),
    ]
    predictions_df = predict_purchases(make_df(spark, WEB_FEED, *events))
    assert values(predictions_df.drop("inicio"))[0] == ("new", "test", False, chance)


def test_detects_mistyped_prices_and_quantities(spark, medium):
    sales_df, products_df, stores_df = read_tables(
        spark, medium, SALES, PRODUCTS, STORES
    )
    # Inject synthetic data entry errors into normal sales sampled from across the table.
    anomaly_ids = values(
        sales_df.where("cantidad = 2 AND precio_unitario > 5"), "id_venta"
    )[::100]
    is_overpriced, is_underpriced, is_high_quantity = (
        col("id_venta").isin(anomaly_ids[n::3]) for n in range(3)
    )
    error_factors = {
        "precio_unitario": when(is_overpriced, 10)
        .when(is_underpriced, 0.1)
        .otherwise(1),
        "cantidad": when(is_high_quantity, 11).otherwise(1),
    }
    altered_df = sales_df.withColumns(
        {name: col(name) * factor for name, factor in error_factors.items()}
    )

    flagged_pdf = local(
        detect_suspicious_sales(altered_df, products_df, stores_df)
    ).sort_values("puesto")

    reasons = dict(zip(flagged_pdf.id_venta, flagged_pdf.motivo))
    expected = [
        "cantidad" if n % 3 == 2 else "precio_unitario" for n in range(len(anomaly_ids))
    ]
    assert [reasons.get(sale_id) for sale_id in anomaly_ids] == expected
    assert len(flagged_pdf) - len(anomaly_ids) < 0.005 * sales_df.count()
    assert list(flagged_pdf.puesto) == list(range(1, len(flagged_pdf) + 1))
    assert flagged_pdf.puntaje.is_monotonic_decreasing


def test_group_baseline_weight_increases_smoothly_with_sample_size(spark):
    sample_sizes = {1: 5_000, 2: 30, 3: 299, 4: 300}
    stores_df = make_df(
        spark, STORES, *({"id_tienda": n, "tipo": str(n)} for n in sample_sizes)
    )
    rows = [
        (
            store * 10_000 + n,
            DAY,
            store,
            None,
            "P",
            1,
            Decimal(1_000 if store == 1 else 4_000),
        )
        for store, size in sample_sizes.items()
        for n in range(size)
    ]
    scored_df = score_sales(
        make_df(spark, SALES, *rows), make_df(spark, PRODUCTS), stores_df
    )
    baseline_prices = values(
        scored_df.select("id_tienda", "precio_esperado").distinct(), "precio_esperado"
    )
    assert baseline_prices == pytest.approx([1_000, 1_134, 1_998, 2_000], rel=0.003)


def test_store_inactive_for_90_days_keeps_decayed_forecast_share(spark):
    rows = [
        (offset, DAY + timedelta(days=offset), store, None, "P", 10)
        for store, days in {1: 400, 2: 295}.items()
        for offset in range(days)
    ]
    forecast_df = forecast_store_demand(make_df(spark, SALES, *rows))
    [(_, active_units), (_, inactive_units)] = values(
        forecast_df.groupBy("id_tienda").sum("unidades_previstas")
    )
    assert inactive_units / active_units == pytest.approx(0.5**1.5, abs=0.01)


def test_clusters_products_by_shared_buyers(spark):
    rng = Random(1)
    rows = {
        (n, f"{'abc'[n % 3]}{rng.randrange(12)}") for n in range(300) for _ in range(6)
    }
    clusters_df = cluster_products(
        make_df(spark, "id_cliente long, id_producto string", *rows)
    )
    prefix_counts_df = clusters_df.groupBy("group").agg(
        count_distinct(left("id_producto", lit(1)))
    )
    assert clusters_df.count() == 36 and set(
        values(prefix_counts_df.drop("group"))
    ) == {1}


def test_recommendations_match_brute_force_top_k_for_any_history_length(spark):
    rng = Random(2)
    skus = [f"P{number:04}" for number in range(1_500)]
    histories = {
        n: set(rng.sample(skus[: rng.choice([40, 1_500])], 1 + n % 9))
        for n in range(200)
    }
    histories[200] = set(rng.sample(skus, 1_200))
    buyer_counts = Counter(sku for history in histories.values() for sku in history)
    histories[201] = set(buyer_counts) - {min(buyer_counts)}
    buyer_counts.update(histories[201])
    cluster_by_sku = {sku: rng.randrange(7) for sku in sorted(buyer_counts)}
    cluster_totals = Counter(cluster_by_sku[sku] for sku in buyer_counts.elements())
    purchases = [
        (customer, sku) for customer, history in histories.items() for sku in history
    ]
    products = [
        (sku, count, cluster_by_sku[sku]) for sku, count in buyer_counts.items()
    ]

    top_k_df = rank_unpurchased_products(
        make_df(spark, "id_cliente long, id_producto string", *purchases),
        make_df(spark, "id_producto string, buyers long, group int", *products),
        count=5,
    )

    expected = []
    for customer, history in histories.items():
        cluster_counts = Counter(cluster_by_sku[sku] for sku in history)
        affinity = {
            n: cluster_counts[n] / cluster_totals[n]
            + POPULARITY_PRIOR_WEIGHT / len(purchases)
            for n in cluster_totals
        }
        ranked = sorted(
            (-buyer_counts[sku] * affinity[cluster_by_sku[sku]], sku)
            for sku in set(buyer_counts) - history
        )
        expected += [
            (customer, rank, sku) for rank, (_, sku) in enumerate(ranked[:5], 1)
        ]
    assert values(top_k_df, "id_cliente", "puesto", "id_producto") == expected
