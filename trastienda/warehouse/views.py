"""The two warehouse views, each defined once for both the catalog and the DataFrame API."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from trastienda.tables.declaration import Table
from trastienda.tables.star import CUSTOMERS, PRODUCTS, SALES, STORES


@dataclass(frozen=True)
class View:
    """A Spark SQL query with a `{table_name}` placeholder for each of its `tables`."""

    name: str
    tables: tuple[Table, ...]
    query: str

    def over(self, *dfs: DataFrame) -> DataFrame:
        """Run the view's query on the given DataFrames, one for each of its tables."""
        inputs = {table.name: df for table, df in zip(self.tables, dfs, strict=True)}
        return dfs[0].sparkSession.sql(self.query, **inputs)

    def create_statement(self, database: str) -> str:
        inputs = {table.name: f"`{database}`.{table.name}" for table in self.tables}
        return f"CREATE OR REPLACE VIEW `{database}`.{self.name} AS {self.query.format(**inputs)}"


# Date attributes are derived from the sale date, which avoids a join and can never miss a date.
# Anonymous sales use their own id as the customer join key, to avoid skew on null keys.
SALES_DETAIL = View(
    "v_ventas_detalle",
    (SALES, STORES, CUSTOMERS, PRODUCTS),
    """
    WITH store AS (
        SELECT id_tienda, nombre AS nombre_tienda, region, ciudad FROM {dim_tienda}
    ), customer AS (
        SELECT id_cliente AS cliente, nombre AS nombre_cliente, email FROM {dim_cliente}
    ), product AS (
        SELECT sku_unificado AS id_producto, nombre AS nombre_producto, categoria, marca
        FROM {dim_producto}
    )
    SELECT
        id_venta, fecha_venta,
        rpad(date_format(fecha_venta, 'MMMM'), 9) AS nombre_mes,
        year(fecha_venta) AS anio,
        quarter(fecha_venta) AS trimestre,
        dayofweek(fecha_venta) IN (1, 7) AS es_fin_semana,
        nombre_tienda, region, ciudad, nombre_cliente, email, segmento_cliente,
        nombre_producto, categoria, marca,
        cantidad, precio_unitario, total_venta, canal_venta, fuente
    FROM {ventas_consolidadas}
    LEFT JOIN customer ON coalesce(id_cliente, id_venta) = cliente AND id_cliente IS NOT NULL
    LEFT JOIN product USING (id_producto)
    LEFT JOIN store USING (id_tienda)
    """,
)

DAILY_SUMMARY = View(
    "v_ventas_resumen_diario",
    (SALES,),
    """
    SELECT
        fecha_venta, id_tienda,
        count(*) AS num_transacciones,
        sum(cantidad) AS unidades_vendidas,
        sum(total_venta) AS total_ventas,
        double(sum(total_venta)) / count(*) AS ticket_promedio,
        count(DISTINCT id_cliente) AS clientes_unicos
    FROM {ventas_consolidadas}
    GROUP BY ALL
    """,
)

VIEWS = (SALES_DETAIL, DAILY_SUMMARY)
