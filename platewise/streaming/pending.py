"""Buffer charges in Spark's keyed state until their order is known to be delivered or failed.

Each state row covers a block of consecutive order ids. This bounds the row size and allows
vectorised processing of a whole block. A micro-batch also touches few state rows, since its order
ids are close together.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, expr, lit, unix_date, when
from pyspark.sql.streaming.state import GroupState

from platewise.operators.chunks import map_chunks

ORDERS_PER_BLOCK = 4096

# Both streams and the state share an all-integer schema: these three keys, then two measures.
_KEYS = ["order_id", "kind", "day"]
_MEASURES = ["pizza_count", "revenue"]
_CHARGE, _DELIVERED, _FAILED = range(3)


def confirmed_charges(charges: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return a stream of ``order_date``, ``pizza_count`` and ``revenue`` for delivered orders.

    ``charges`` has one row per pizza with ``order_id``, ``order_date`` and ``revenue``;
    ``outcomes`` has an ``order_id`` and a ``delivered`` flag. All must be non-null. Each charge is
    emitted once, in the first micro-batch by which both it and its order's delivery have arrived.
    """

    def pre_aggregate(chunk: pa.RecordBatch):
        grouped = pa.table(chunk).group_by(_KEYS, use_threads=False)
        totals = grouped.aggregate([(name, "sum") for name in _MEASURES])
        return totals.rename_columns(_KEYS + _MEASURES).to_batches()

    def reconcile(_: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState):
        columns = _KEYS + _MEASURES
        state_rows = np.frombuffer(
            state.get[0] if state.exists else b"", "<i8"
        ).reshape(-1, len(columns))
        rows = np.concatenate(
            [state_rows, *(pdf[columns].to_numpy("<i8") for pdf in pdfs)]
        )
        order_ids, event_types = rows[:, 0], rows[:, 1]
        is_charge = event_types == _CHARGE
        confirmed = rows[
            is_charge & np.isin(order_ids, order_ids[event_types == _DELIVERED])
        ]
        remaining = rows[~(is_charge & np.isin(order_ids, order_ids[~is_charge]))]

        keys, group_indices = np.unique(
            remaining[:, : len(_KEYS)], axis=0, return_inverse=True
        )
        totals = np.zeros((len(keys), len(_MEASURES)), "<i8")
        np.add.at(totals, group_indices.ravel(), remaining[:, len(_KEYS) :])
        state.update((np.hstack([keys, totals]).tobytes(),))
        yield pd.DataFrame(confirmed, columns=columns)

    charge_events = charges.withColumns(
        {"kind": lit(_CHARGE), "day": unix_date("order_date"), "pizza_count": lit(1)}
    )
    outcome_events = outcomes.withColumn(
        "kind", when(col("delivered"), _DELIVERED).otherwise(_FAILED)
    )
    events = charge_events.unionByName(outcome_events, allowMissingColumns=True).fillna(
        0
    )
    encoded_events = events.select(
        *(col(name).cast("bigint") for name in _KEYS + _MEASURES)
    )
    schema = encoded_events.schema.toDDL()
    # Pre-aggregate in each task before the shuffle, so a very large order does not cause skew.
    return (
        map_chunks(encoded_events, pre_aggregate, schema)
        .withColumn("block", expr(f"order_id div {ORDERS_PER_BLOCK}"))
        .groupBy("block")
        .applyInPandasWithState(
            reconcile, schema, "rows binary", "update", timeoutConf="NoTimeout"
        )
        .select(
            date_from_unix_date(col("day").cast("int")).alias("order_date"), *_MEASURES
        )
    )
