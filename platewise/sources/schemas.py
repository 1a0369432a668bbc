"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # Restaurant tables. Each purchase row is one item, so duplicate rows are separate items.
    "purchases": _schema(customer_id=_ID, order_date=_DATE, product_id=_ID),
    "menu": _schema(product_id=_ID, product_name=_TEXT, price=DecimalType(12, 2)),
    "members": _schema(customer_id=_ID, join_date=_DATE),
    # Pizza service tables. Each order line is one pizza; each delivery record covers a whole order.
    "customer_orders": _schema(
        order_id=_ID,
        customer_id=_ID,
        pizza_id=_ID,
        exclusions=_TEXT,
        extras=_TEXT,
        order_time=_TIME,
    ),
    "runner_orders": _schema(
        order_id=_ID, runner_id=_ID, pickup_time=_TEXT, distance=_TEXT, duration=_TEXT
    ),
    "pizza_names": _schema(pizza_id=_ID, pizza_name=_TEXT),
    "pizza_recipes": _schema(pizza_id=_ID, toppings=_TEXT),
    "pizza_toppings": _schema(topping_id=_ID, topping_name=_TEXT),
    "runners": _schema(runner_id=_ID, registration_date=_DATE),
    "runner_ratings": _schema(
        rating_id=_ID,
        order_id=_ID,
        customer_id=_ID,
        rating=IntegerType(),
        rated_at=_TIME,
        remark=_TEXT,
    ),
}
