"""The warehouse star schema: the sales fact table, its dimensions and the ETL control tables."""

from trastienda.tables.declaration import (
    MONEY,
    TIME,
    HashPartitioning,
    PeriodPartitioning,
    ValuePartitioning,
    Field,
    ForeignKey,
    GeneratedDefault,
    SinglePartitioning,
    Table,
)

# Allowed values for sales channel, sale origin, store type and customer segment.
CHANNELS = ("online", "tienda")
ORIGINS = ("pos", "web", "otros")
STORE_TYPES = ("flagship", "outlet", "pop-up", "regular")
ASSIGNED_SEGMENTS = ("vip", "premium", "regular", "nuevo")
UNCLASSIFIED = "sin_clasificar"
ANONYMOUS = "anonimo"
SEGMENTS = (*ASSIGNED_SEGMENTS, UNCLASSIFIED, ANONYMOUS)

# Crosswalk identifiers for the POS and inventory service product code systems.
POS_CODE_SYSTEM = "pos"
INVENTORY_CODE_SYSTEM = "inventario"

_UPDATED_AT = Field("ultima_actualizacion", TIME, default=GeneratedDefault.LOAD_TIME)

STORES = Table(
    "dim_tienda",
    "The stores of the chain",
    (
        Field("id_tienda", "bigint"),
        Field("nombre", "string", required=True, max_length=100),
        Field("region", "string", max_length=50),
        Field("ciudad", "string", max_length=50),
        Field("tipo", "string", max_length=30, allowed=STORE_TYPES),
        Field("fecha_apertura", "date"),
        Field("activa", "boolean", default=True),
        _UPDATED_AT,
    ),
    key=("id_tienda",),
    partitioning=SinglePartitioning(),
)

PRODUCTS = Table(
    "dim_producto",
    "The catalog, by unified SKU",
    (
        Field("sku_unificado", "string", max_length=50),
        Field("nombre", "string", required=True, max_length=200),
        Field("categoria", "string", max_length=50),
        Field("subcategoria", "string", max_length=50),
        Field("marca", "string", max_length=50),
        Field("precio_sugerido", MONEY, comment="List price"),
        Field("activo", "boolean", default=True),
        _UPDATED_AT,
    ),
    key=("sku_unificado",),
    partitioning=SinglePartitioning(),
    sort_by=("sku_unificado",),
)

CUSTOMERS = Table(
    "dim_cliente",
    "The current record of each customer",
    (
        Field("id_cliente", "bigint"),
        Field("nombre", "string", max_length=100),
        Field("email", "string", max_length=150),
        Field("segmento", "string", max_length=20, allowed=SEGMENTS),
        Field("fecha_registro", "date"),
        Field("activo", "boolean", default=True),
        _UPDATED_AT,
    ),
    key=("id_cliente",),
    partitioning=HashPartitioning("id_cliente"),
    sort_by=("id_cliente",),
)

CALENDAR = Table(
    "dim_fecha",
    "One row per day, in whole years",
    (
        Field("fecha", "date"),
        Field("anio", "int", required=True),
        Field("mes", "int", required=True, minimum=1, maximum=12),
        Field("dia", "int", required=True, minimum=1, maximum=31),
        Field("trimestre", "int", required=True, minimum=1, maximum=4),
        Field("semana", "int", required=True, comment="ISO week"),
        Field(
            "dia_semana",
            "int",
            required=True,
            minimum=1,
            maximum=7,
            comment="Sunday is 1",
        ),
        Field("nombre_dia", "string", max_length=20),
        Field("nombre_mes", "string", max_length=20),
        Field("es_fin_semana", "boolean"),
        Field("es_festivo", "boolean", default=False),
        Field("nombre_festivo", "string", max_length=100),
    ),
    key=("fecha",),
    partitioning=SinglePartitioning(),
    sort_by=("fecha",),
)

CROSSWALK = Table(
    "producto_map",
    "The product codes of each system and the unified SKU they stand for",
    (
        Field("id_mapeo", "bigint", default=GeneratedDefault.SERIAL),
        Field("sistema", "string", required=True, max_length=50),
        Field("id_sistema", "string", required=True, max_length=100),
        Field("sku_unificado", "string", required=True, max_length=50),
        Field(
            "activo", "boolean", default=True, comment="Only true makes a mapping count"
        ),
        Field("fecha_creacion", TIME, default=GeneratedDefault.LOAD_TIME),
    ),
    key=("id_mapeo",),
    natural_key=("sistema", "id_sistema"),
    foreign_keys=(ForeignKey("fk_producto_unificado", "sku_unificado", PRODUCTS),),
    partitioning=SinglePartitioning(),
    sort_by=("sistema", "id_sistema"),
)

SALES = Table(
    "ventas_consolidadas",
    "The fact table: one row per sale, from every source",
    (
        Field("id_venta", "bigint"),
        Field("fecha_venta", "date", required=True),
        Field("id_tienda", "bigint", required=True),
        Field("id_cliente", "bigint", comment="Null for an anonymous sale"),
        Field(
            "id_producto", "string", required=True, max_length=50, comment="Unified SKU"
        ),
        Field("cantidad", "int", required=True, minimum=0),
        Field("precio_unitario", MONEY, required=True, minimum=0),
        Field("total_venta", MONEY, required=True),
        Field("canal_venta", "string", required=True, max_length=20, allowed=CHANNELS),
        Field(
            "segmento_cliente",
            "string",
            max_length=20,
            comment="Segment when last loaded",
        ),
        Field("created_at", TIME, required=True),
        Field(
            "fuente",
            "string",
            required=True,
            max_length=20,
            allowed=ORIGINS,
            comment="System that reported the sale",
        ),
        Field(
            "dedup_hash",
            "string",
            max_length=32,
            comment="MD5 of the content as first loaded",
        ),
        Field("carga_timestamp", TIME, default=GeneratedDefault.LOAD_TIME),
    ),
    key=("id_venta",),
    foreign_keys=(
        ForeignKey("fk_tienda", "id_tienda", STORES),
        ForeignKey("fk_producto", "id_producto", PRODUCTS),
        ForeignKey("fk_cliente", "id_cliente", CUSTOMERS),
        ForeignKey("fk_fecha", "fecha_venta", CALENDAR),
    ),
    partitioning=PeriodPartitioning("fecha_venta"),
    sort_by=("fecha_venta", "id_tienda", "id_producto", "created_at"),
    bloom_filters=("id_producto", "id_cliente", "dedup_hash"),
)

INVENTORY = Table(
    "dim_inventario",
    "Closing stock per product, location and day",
    (
        Field("id_inventario", "bigint", default=GeneratedDefault.SERIAL),
        Field("sku_unificado", "string", required=True, max_length=50),
        Field("ubicacion", "string", required=True, max_length=50),
        Field("stock", "int", required=True, minimum=0),
        Field("stock_minimo", "int", comment="Reorder level"),
        Field("fecha_snapshot", "date", required=True),
    ),
    key=("id_inventario",),
    natural_key=("sku_unificado", "ubicacion", "fecha_snapshot"),
    foreign_keys=(ForeignKey("fk_inv_producto", "sku_unificado", PRODUCTS),),
    partitioning=PeriodPartitioning("fecha_snapshot"),
    sort_by=("fecha_snapshot", "sku_unificado"),
    bloom_filters=("sku_unificado",),
)

ERRORS = Table(
    "staging_errors",
    "Records that a load rejected, with the reason",
    (
        Field("id_error", "bigint", default=GeneratedDefault.SERIAL),
        Field("fuente", "string", required=True, max_length=50),
        Field("registro_json", "string", required=True, comment="The raw record"),
        Field("error_descripcion", "string", required=True),
        Field("error_timestamp", TIME, default=GeneratedDefault.LOAD_TIME),
        Field("procesado", "boolean", default=False, comment="True once handled"),
    ),
    key=("id_error",),
    partitioning=PeriodPartitioning("error_timestamp"),
    sort_by=("fuente", "error_timestamp"),
)

WATERMARKS = Table(
    "etl_watermarks",
    "How far each source has been loaded",
    (
        Field("fuente", "string", max_length=50),
        Field("ultimo_timestamp", TIME, required=True),
        _UPDATED_AT,
        Field(
            "registros_procesados",
            "bigint",
            default=0,
            comment="Rows extracted by the last load that advanced the mark",
        ),
    ),
    key=("fuente",),
    partitioning=ValuePartitioning("fuente"),
)

STAR_SCHEMA = (
    STORES,
    PRODUCTS,
    CUSTOMERS,
    CALENDAR,
    CROSSWALK,
    SALES,
    INVENTORY,
    ERRORS,
    WATERMARKS,
)
