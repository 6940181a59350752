"""The five tables of the star schema, with their types, keys, defaults and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

VERSION_COLUMNS = {
    "effective_date": "TIMESTAMP_NTZ",
    "end_date": "TIMESTAMP_NTZ",
    "is_current": "BOOLEAN",
    "version": "INT",
    "created_at": "TIMESTAMP_NTZ",
    "updated_at": "TIMESTAMP_NTZ",
}

# Columns that default to the load timestamp when a batch does not supply them.
LOAD_TIME_COLUMNS = ("effective_date", "created_at", "updated_at")


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition. If `columns` is empty, the schema is inferred from the rows written.

    `identity` is the natural key. Both it and `surrogate_key` are unique and non-null; the surrogate
    key is generated for rows that lack one. `mandatory` lists additional NOT NULL columns.

    If `by_month` is set, the table is partitioned by the month of `date_key`. Values of the
    `indexed` columns are also stored in a narrow bucketed index table for looking up incoming rows.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    identity: tuple[str, ...] = ()
    surrogate_key: str | None = None
    mandatory: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    by_month: bool = False
    indexed: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def not_null(self) -> tuple[str, ...]:
        generated_columns = (self.surrogate_key,) if self.surrogate_key else ()
        return (*generated_columns, *self.identity, *self.mandatory)


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """An SCD Type 2 dimension with one row per entity version. A change in `tracked` creates a new version."""

    label: str = ""
    tracked: tuple[str, ...] = ()

    @property
    def business_key(self) -> str:
        return self.identity[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        excluded_columns = {self.surrogate_key, self.business_key, *VERSION_COLUMNS}
        return tuple(name for name in self.columns if name not in excluded_columns)


def define_dimension(
    entity: str, attributes: Mapping[str, str], tracked: tuple[str, ...]
) -> Dimension:
    """Define `dim_<entity>` with a surrogate key, business key, name, `attributes` and version columns."""
    surrogate_key = f"{entity}_key"
    business_key = f"{entity}_id"
    label = f"{entity}_name"
    return Dimension(
        name=f"dim_{entity}",
        columns={
            surrogate_key: "BIGINT",
            business_key: "STRING",
            label: "STRING",
            **attributes,
            **VERSION_COLUMNS,
        },
        identity=(business_key, "version"),
        surrogate_key=surrogate_key,
        mandatory=(label, "effective_date", "is_current"),
        defaults={"is_current": True, "version": 1},
        label=label,
        tracked=tracked,
    )


def define_lineage_table(table: Table) -> Table:
    """Define the table recording the source table and batch of each row a lineage-tracked load adds to `table`."""
    key_columns = {name: table.columns[name] for name in table.identity}
    lineage_columns = {
        "source_table": "STRING",
        "source_id": "BIGINT",
        "created_at": "TIMESTAMP_NTZ",
    }
    return Table(f"{table.name}_lineage", key_columns | lineage_columns)


DIM_CUSTOMER = define_dimension(
    "customer",
    dict.fromkeys(
        ("email", "phone", "address", "city", "state", "country", "postal_code"),
        "STRING",
    ),
    tracked=("customer_name", "email", "phone", "address"),
)

DIM_PRODUCT = define_dimension(
    "product",
    {
        "category": "STRING",
        "subcategory": "STRING",
        "brand": "STRING",
        "price": "DOUBLE",
        "cost": "DOUBLE",
    },
    tracked=("product_name", "category", "brand", "price"),
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "INT",
        "date": "DATE",
        "year": "INT",
        "quarter": "INT",
        "month": "INT",
        "month_name": "STRING",
        "day": "INT",
        "day_of_week": "INT",
        "day_name": "STRING",
        "is_weekend": "BOOLEAN",
        "is_holiday": "BOOLEAN",
    },
    identity=("date_key",),
    mandatory=("date",),
)

FACT_ORDER = Table(
    "fact_order",
    {
        "order_key": "BIGINT",
        "order_id": "STRING",
        "customer_key": "BIGINT",
        "product_key": "BIGINT",
        "date_key": "INT",
        "quantity": "BIGINT",
        "unit_price": "DOUBLE",
        "total_amount": "DOUBLE",
        "discount_amount": "DOUBLE",
        "tax_amount": "DOUBLE",
        "shipping_amount": "DOUBLE",
        "order_status": "STRING",
        "created_at": "TIMESTAMP_NTZ",
    },
    identity=("order_id",),
    surrogate_key="order_key",
    mandatory=(
        "customer_key",
        "product_key",
        "date_key",
        "quantity",
        "unit_price",
        "total_amount",
    ),
    defaults={"discount_amount": 0.0, "tax_amount": 0.0, "shipping_amount": 0.0},
    sort_by=("date_key",),
    by_month=True,
    indexed=("order_id",),
)

FACT_SALES = Table(
    "fact_sales",
    {
        "sale_key": "BIGINT",
        "sale_id": "STRING",
        "customer_key": "BIGINT",
        "product_key": "BIGINT",
        "date_key": "INT",
        "quantity_sold": "BIGINT",
        "unit_price": "DOUBLE",
        "total_revenue": "DOUBLE",
        "cost_of_goods": "DOUBLE",
        "gross_profit": "DOUBLE",
        "profit_margin": "DOUBLE",
        "created_at": "TIMESTAMP_NTZ",
    },
    identity=("sale_id",),
    surrogate_key="sale_key",
    mandatory=(
        "customer_key",
        "product_key",
        "date_key",
        "quantity_sold",
        "unit_price",
        "total_revenue",
    ),
    sort_by=("date_key",),
    by_month=True,
    indexed=("sale_id",),
)

STAR_SCHEMA = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_ORDER, FACT_SALES)
