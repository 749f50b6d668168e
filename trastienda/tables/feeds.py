"""Raw feed schemas. Constraints are warehouse requirements that incoming data may violate."""

from trastienda.tables.declaration import MONEY, TIME, Field, Table
from trastienda.tables.star import CROSSWALK, CUSTOMERS, INVENTORY, SALES

_PRODUCT_CODE = Field(
    "id_producto",
    "string",
    required=True,
    max_length=CROSSWALK.field("id_sistema").max_length,
)

POS_RECORD = Table(
    "venta_pos",
    "One sale as a till reports it",
    (
        Field("id_venta", "bigint", required=True),
        Field("created_at", "string", required=True),
        SALES.field("id_tienda"),
        SALES.field("id_cliente"),
        _PRODUCT_CODE,
        SALES.field("cantidad"),
        SALES.field("precio_unitario"),
    ),
)

POS_FEED = Table(
    "ventas_pos",
    "Till records in arrival order (seq), grouped into deliveries (lote)",
    (Field("seq", "bigint"), Field("lote", "int"), *POS_RECORD.fields),
    key=("seq",),
)

CRM_RECORD = Table(
    "cliente_crm",
    "One version of a customer as the CRM reports it",
    (
        Field("id_cliente", "bigint", required=True),
        CUSTOMERS.field("nombre"),
        CUSTOMERS.field("email"),
        CUSTOMERS.field("segmento"),
        Field("fecha_actualizacion", "date"),
    ),
)

CRM_FEED = Table(
    "crm_clientes",
    "Customer versions in arrival order (seq)",
    (Field("seq", "bigint"), *CRM_RECORD.fields),
    key=("seq",),
)

# Event types logged by the web shop.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

PURCHASE_ITEM = Table(
    "articulo_comprado",
    "One line of a web purchase",
    (Field("product_id", "string"), Field("quantity", "int"), Field("price", MONEY)),
)

WEB_FEED = Table(
    "web_logs",
    "Site events of all kinds under one schema, without a key",
    (
        Field("event_type", "string"),
        Field("ts", TIME),
        Field("session_id", "string"),
        Field("user_id", "bigint"),
        Field("device", "string"),
        Field("page", "string"),
        Field("referrer", "string"),
        Field("product_id", "string"),
        Field("quantity", "int"),
        Field("order_id", "bigint"),
        Field("total_amount", MONEY),
        Field("payment_method", "string"),
        Field("items", f"array<struct<{PURCHASE_ITEM.schema}>>"),
    ),
)

STOCK_ENTRY = Table(
    "entrada_inventario",
    "The stock of one product at one location, within an inventory response",
    (
        _PRODUCT_CODE,
        Field("sku_sistema", "string", comment="Till code of the product"),
        INVENTORY.field("ubicacion"),
        INVENTORY.field("stock"),
        INVENTORY.field("stock_minimo"),
        Field("ultima_actualizacion", TIME),
    ),
)

INVENTORY_FEED = Table(
    "inventario_api",
    "Responses of the inventory service in arrival order (id_respuesta)",
    (
        Field("id_respuesta", "bigint"),
        Field("ts", TIME, required=True),
        Field("status", "string"),
        Field("data", f"array<struct<{STOCK_ENTRY.schema}>>"),
    ),
    key=("id_respuesta",),
)

LANDED_FILES = Table(
    "archivos_fuente",
    "Landed files that are not parsed yet, in arrival order (id_archivo)",
    (
        Field("id_archivo", "bigint"),
        Field("fuente", "string", required=True),
        Field("nombre", "string", required=True),
        Field("recibido_en", TIME, required=True),
        Field("contenido", "string", required=True),
    ),
    key=("id_archivo",),
)
