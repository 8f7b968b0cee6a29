"""Declared source tables of the food-delivery database.

Every table has a one-column primary key.  ``TableSpec`` carries the
column types as stored in the exports, the database's own table name
(which names the change topic), and the key.  The specs are the single
place schemas are declared; loaders, decoders, checks and views all
read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TOPIC_PREFIX = "postgres.public."


@dataclass(frozen=True)
class TableSpec:
    """A keyed source table.

    ``name`` is the export's name, ``db_name`` the database table name that
    the change topic uses, ``columns`` the (name, Spark type) pairs in
    export order, ``key`` the primary-key column (always the first).
    """

    name: str
    db_name: str
    columns: tuple[tuple[str, T.DataType], ...]
    exported: bool = True

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.db_name

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def wire_schema(self) -> T.StructType:
        """Schema of a row image inside a change event: dates travel as day numbers."""
        return T.StructType(
            [
                T.StructField(c, T.IntegerType() if isinstance(t, T.DateType) else t, True)
                for c, t in self.columns
            ]
        )

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()


def _spec(name, db_name, cols, exported=True):
    return TableSpec(name, db_name, tuple(cols), exported)


TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _spec(
            "restaurant_info",
            "restaurant_info",
            [("id", L), ("name", S), ("phone", S), ("email", S), ("cuisine_type", S),
             ("price_range", S), ("vat_code", L)],
        ),
        _spec(
            "restaurant_service",
            "restaurant_service",
            [("restaurant_id", L), ("take_away", B), ("delivery", B), ("dine_in", B),
             ("parking_lots", I), ("accessible", B), ("children_area", B), ("children_food", B)],
        ),
        _spec(
            "restaurant_address",
            "restaurant_address",
            [("restaurant_id", L), ("street", S), ("address_number", S), ("zip_code", I),
             ("city", S), ("province", S), ("country", S)],
        ),
        _spec(
            "customer_info",
            "customer",
            [("id", L), ("username", S), ("first_name", S), ("last_name", S), ("birthdate", D),
             ("email", S), ("fiscal_code", S)],
        ),
        _spec(
            "customer_address",
            "customer_address",
            [("id", L), ("customer_id", L), ("street", S), ("address_number", S), ("zip_code", I),
             ("city", S), ("province", S), ("country", S)],
        ),
        _spec(
            "dish",
            "dish",
            [("id", L), ("restaurant_id", L), ("name", S), ("price", I), ("currency", S),
             ("category", S), ("description", S)],
        ),
        _spec(
            "ingredient",
            "ingredient",
            [("id", L), ("name", S), ("description", S), ("carbs", I), ("proteins", I),
             ("fats", I), ("fibers", I), ("salt", I), ("calories", I)],
        ),
        _spec(
            "dish_ingredient",
            "dish_ingredient",
            [("id", L), ("dish_id", L), ("ingredient_id", L), ("supplier_id", L)],
        ),
        _spec(
            "reviews_dish",
            "reviews_dish",
            [("id", L), ("dish_id", L), ("customer_id", L), ("rating", I), ("description", S)],
        ),
        _spec(
            "restaurant_review",
            "restaurant_review",
            [("id", L), ("restaurant_id", L), ("customer_id", L), ("rating", I), ("description", S)],
        ),
        _spec(
            "food_order",
            "order",
            [("id", L), ("name", S), ("customer_id", L), ("restaurant_id", L), ("supplier_id", L),
             ("order_date", D), ("payment_date", D), ("delivery_date", D), ("description", S),
             ("total_amount", I), ("currency", S), ("supply_order", B)],
        ),
        # Exists only in the change feed: no export.
        _spec("payment_method", "payment_method", [("id", L), ("customer_id", L), ("name", S)],
              exported=False),
    ]
}

EXPORTED = [s.name for s in TABLES.values() if s.exported]


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str


# Declared relationships of the database schema (supplier_id has no parent table).
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("customer_address", "customer_id", "customer_info"),
    ForeignKey("food_order", "customer_id", "customer_info"),
    ForeignKey("reviews_dish", "customer_id", "customer_info"),
    ForeignKey("restaurant_review", "customer_id", "customer_info"),
    ForeignKey("restaurant_service", "restaurant_id", "restaurant_info"),
    ForeignKey("restaurant_address", "restaurant_id", "restaurant_info"),
    ForeignKey("dish", "restaurant_id", "restaurant_info"),
    ForeignKey("restaurant_review", "restaurant_id", "restaurant_info"),
    ForeignKey("food_order", "restaurant_id", "restaurant_info"),
    ForeignKey("dish_ingredient", "dish_id", "dish"),
    ForeignKey("reviews_dish", "dish_id", "dish"),
    ForeignKey("dish_ingredient", "ingredient_id", "ingredient"),
    ForeignKey("payment_method", "customer_id", "customer_info"),
)


@dataclass(frozen=True)
class DomainRule:
    """One column rule of the database schema.

    ``kind`` is ``range`` (lo..hi, either bound optional), ``width`` (the
    value must fit a SQL integer type of ``lo..hi``), ``length`` (at most
    ``hi`` characters) or ``not_null``.
    """

    table: str
    column: str
    kind: str
    lo: int | None = None
    hi: int | None = None


SMALLINT = (-32768, 32767)
INT32 = (-2147483648, 2147483647)


def _domain_rules() -> tuple[DomainRule, ...]:
    rules: list[DomainRule] = [
        # Check constraints of the database schema.
        DomainRule("restaurant_review", "rating", "range", 0, 10),
        DomainRule("reviews_dish", "rating", "range", 0, None),
        DomainRule("dish", "price", "range", 0, None),
        DomainRule("food_order", "total_amount", "range", 0, None),
        *[DomainRule("ingredient", c, "range", 0, 100)
          for c in ("carbs", "proteins", "fats", "fibers", "salt")],
        DomainRule("ingredient", "calories", "range", 0, None),
        DomainRule("customer_info", "birthdate", "not_null"),
        # Integer widths: INT vat_code, SMALLINT ratings, price, amount and nutrients.
        DomainRule("restaurant_info", "vat_code", "width", *INT32),
        DomainRule("restaurant_review", "rating", "width", *SMALLINT),
        DomainRule("reviews_dish", "rating", "width", *SMALLINT),
        DomainRule("dish", "price", "width", *SMALLINT),
        DomainRule("food_order", "total_amount", "width", *SMALLINT),
        *[DomainRule("ingredient", c, "width", *SMALLINT)
          for c in ("carbs", "proteins", "fats", "fibers", "salt")],
    ]
    # VARCHAR lengths: these columns are narrower than the default of 255.
    narrow = {"phone": 20, "price_range": 10, "fiscal_code": 16, "address_number": 10,
              "province": 2, "currency": 3}
    for spec in TABLES.values():
        if not spec.exported:
            continue
        for c, t in spec.columns:
            if isinstance(t, T.StringType):
                rules.append(DomainRule(spec.name, c, "length", None, narrow.get(c, 255)))
    return tuple(rules)


DOMAIN_RULES = _domain_rules()


@dataclass(frozen=True)
class Tables:
    """A set of source-table DataFrames keyed by export name."""

    frames: dict = field(default_factory=dict)

    def __getitem__(self, name):
        return self.frames[name]

    def __contains__(self, name):
        return name in self.frames

    def with_(self, **updates) -> "Tables":
        merged = dict(self.frames)
        merged.update(updates)
        return Tables(merged)
