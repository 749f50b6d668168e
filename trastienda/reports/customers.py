"""Customer reports: RFM scores, cohort retention and profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    min_by,
    months_between,
    struct,
)

from trastienda.functions.money import money_sum, safe_divide
from trastienda.functions.times import month_of
from trastienda.operators.ordering import add_running_totals
from trastienda.scratch import checkpoint
from trastienda.tables.declaration import MONEY_TOTAL
from trastienda.tables.star import UNCLASSIFIED

NUM_RFM_SCORES = 5


def buying_habits(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM).

    Recency is the number of days from the customer's last sale to the latest sale overall.
    Frequency is the number of distinct days with a sale, and monetary value is total spend.
    """
    as_of_date = sales.agg(F.max("fecha_venta")).scalar()
    customer_stats = (
        sales.dropna(subset=["id_cliente"])
        .groupBy("id_cliente")
        .agg(
            F.max("fecha_venta").alias("last_day"),
            count_distinct("fecha_venta").alias("frecuencia"),
            F.sum("total_venta").alias("monto"),
        )
    )
    recency = datediff(as_of_date, "last_day").alias("recencia")
    return customer_stats.select("id_cliente", recency, "frecuencia", "monto")


def customer_rfm(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Score each `buying_habits` metric from 1 to 5 by the share of customers ranked strictly lower.

    Scores are exact. They are assigned from a small set of cutoffs, which avoids sorting customers
    or joining them to their ranks.
    """
    rfm = checkpoint(buying_habits(sales))
    metrics = {
        "puntaje_r": (-col("recencia")).cast(MONEY_TOTAL),
        "puntaje_f": col("frecuencia").cast(MONEY_TOTAL),
        "puntaje_m": col("monto"),
    }
    scored = rfm.withColumn(
        "steps", _compute_score_cutoffs(rfm, metrics).scalar()
    ).withColumns(
        {name: _assign_score(name, metric) for name, metric in metrics.items()}
    )
    return scored.join(customers, "id_cliente", "left").select(
        "id_cliente", "segmento", "recencia", "frecuencia", "monto", *metrics
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort."""
    monthly = (
        sales.dropna(subset=["id_cliente"])
        .groupBy("id_cliente", month_of("fecha_venta").alias("mes"))
        .agg(F.sum("total_venta").alias("ingresos"))
        .withColumn("cohorte", F.min("mes").over(Window.partitionBy("id_cliente")))
    )
    cohort_age = months_between("mes", "cohorte").cast("int").alias("meses")
    cohorts = monthly.groupBy("cohorte", cohort_age).agg(
        count("*").alias("clientes_activos"), money_sum("ingresos").alias("ingresos")
    )
    cohort_size = F.max("clientes_activos").over(Window.partitionBy("cohorte"))
    return cohorts.select(
        "cohorte",
        "meses",
        "clientes_activos",
        cohort_size.alias("clientes_cohorte"),
        safe_divide("clientes_activos", cohort_size).alias("retencion"),
        "ingresos",
    )


def customer_overview(
    customers: DataFrame, sales: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one profile per customer who has registered, purchased or signed in to the web shop."""
    registered = customers.select(
        "id_cliente", lit(True).alias("registrado"), "segmento"
    )
    most_frequent_store = min_by("id_tienda", struct(-col("sales"), "id_tienda"))
    purchase_stats = (
        sales.dropna(subset=["id_cliente"])
        .groupBy("id_cliente", "id_tienda")
        .agg(
            count("*").alias("sales"),
            F.sum("total_venta").alias("spend"),
            F.max("fecha_venta").alias("last_day"),
        )
        .groupBy("id_cliente")
        .agg(
            F.sum("sales").alias("num_ventas"),
            money_sum("spend").alias("total"),
            F.max("last_day").alias("ultima_compra"),
            most_frequent_store.alias("tienda_habitual"),
        )
    )
    web_stats = (
        events.dropna(subset=["user_id"])
        .groupBy(col("user_id").alias("id_cliente"))
        .agg(
            count_distinct("session_id").alias("sesiones_web"),
            F.max("ts").alias("ultima_visita"),
        )
    )
    profiles = registered.join(purchase_stats, "id_cliente", "full").join(
        web_stats, "id_cliente", "full"
    )
    defaults = {"registrado": False, "segmento": UNCLASSIFIED}
    return profiles.fillna(defaults).fillna(0, ["num_ventas", "total", "sesiones_web"])


def _compute_score_cutoffs(rfm: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Return a single row holding an array of at most `NUM_RFM_SCORES` cutoffs per metric.

    Each cutoff has the score column name (`score`), the score value (`grade`) and the minimum
    metric value that receives it (`lowest`).
    """
    unpivoted = rfm.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    cumulative_counts = add_running_totals(
        unpivoted.groupBy("score", "merit").count(),
        ["score", "merit"],
        {"seen": "count"},
    )
    # Each metric covers every customer once, so modulo the customer count resets the running total.
    num_customers_sql = f"(seen_total div {len(metrics)})"
    score = expr(
        f"int(1 + {NUM_RFM_SCORES} * ((seen - count) % {num_customers_sql}) div {num_customers_sql})"
    )
    cutoffs = cumulative_counts.groupBy("score", score.alias("grade")).agg(
        F.min("merit").alias("lowest")
    )
    return cutoffs.agg(collect_list(struct("score", "grade", "lowest")))


def _assign_score(score_name: str, metric: Column) -> Column:
    cutoffs_met = F.filter(
        "steps",
        lambda cutoff: (cutoff["score"] == score_name) & (cutoff["lowest"] <= metric),
    )
    return array_max(cutoffs_met["grade"])
