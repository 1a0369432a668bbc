"""Order volume by weekday and hour, for staffing. A grid cell is an hour-of-week index (0-167)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    flatten,
    floor,
    get,
    getbit,
    inline,
    lit,
    sequence,
    struct,
    transform,
    weekday,
    when,
)

from platewise.functions.times import weekday_name

_NUM_CELLS = 7 * 24
_CELLS_PER_WORD = 56


def order_volume_grid(lines: DataFrame) -> DataFrame:
    """Count orders and pizzas by weekday and hour. A null in either dimension marks a subtotal.

    An order with lines in two cells is counted in both, but only once in their total. A cube with
    a distinct count would shuffle every order four times. Instead, each order is shuffled once to
    collect its set of cells, and only the distinct sets are expanded into subtotals.
    """
    order_time = col("order_time")
    line_cells = lines.where(order_time.isNotNull()).select(
        "order_id", (weekday(order_time) * 24 + F.hour(order_time)).alias("cell")
    )
    pizza_counts = line_cells.groupBy("cell").agg(
        array("cell").alias("cells"), count("*").alias("pizzas")
    )
    grouping_keys = array_distinct(flatten(transform("cells", _with_subtotals)))
    return (
        _orders_per_cell_set(line_cells)
        .unionByName(pizza_counts, allowMissingColumns=True)
        .select(
            inline(grouping_keys).alias("day_of_week", "hour_of_day"),
            "orders",
            "pizzas",
        )
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            coalesce(F.sum("orders"), lit(0)).alias("order_count"),
            F.sum("pizzas").alias("pizza_count"),
        )
    )


def _orders_per_cell_set(line_cells: DataFrame) -> DataFrame:
    """Count ``orders`` per distinct set of ``cells``, aggregating each set as a bitmap."""

    def build_bitmap_word(word_index: int) -> Column:
        mask = expr(f"shiftleft(1L, cell % {_CELLS_PER_WORD})")
        return bit_or(when(floor(col("cell") / _CELLS_PER_WORD) == word_index, mask))

    def is_bit_set(cell: Column) -> Column:
        word = get("words", (cell / _CELLS_PER_WORD).cast("int"))
        return getbit(word, cell % _CELLS_PER_WORD) == 1

    return (
        line_cells.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            array(*map(build_bitmap_word, range(_NUM_CELLS // _CELLS_PER_WORD))).alias(
                "words"
            )
        )
        .groupBy("words")
        .agg(count("*").alias("orders"))
        .select(
            F.filter(sequence(lit(0), lit(_NUM_CELLS - 1)), is_bit_set).alias("cells"),
            "orders",
        )
    )


def _with_subtotals(cell: Column) -> Column:
    """Return a cell's four grouping keys: day and hour, day only, hour only, and grand total."""
    days = (weekday_name((cell / 24).cast("int")), lit(None))
    hours = ((cell % 24).cast("bigint"), lit(None))
    keys = (
        struct(day.alias("day"), hour.alias("hour")) for day in days for hour in hours
    )
    return array(*keys)
