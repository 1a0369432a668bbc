"""Weighted frequent itemset mining with a maximum itemset size.

MLlib's FP-growth supports neither weights nor a size limit, so one large, frequent basket makes it
enumerate every subset of that basket. Level-wise mining, one id at a time, avoids both limitations.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    posexplode,
    size,
    sort_array,
)

from platewise.functions.text import empty_id_array
from platewise.sources.scratch import materialize


def frequent_itemsets(
    df: DataFrame,
    ids: Column,
    weight: Column,
    min_support_ratio: Fraction,
    max_size: int,
) -> DataFrame:
    """Find itemsets whose support is at least ``min_support_ratio`` of the non-empty rows' weight.

    Returns ``itemset`` (ascending ids) and its exact ``support``. Identical baskets are aggregated
    first. Only frequent itemsets are extended, using the larger ids in the baskets containing them.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    baskets = materialize(
        df.groupBy(sort_array(array_distinct(ids)).alias("rest")).agg(
            F.sum(weight).alias("weight")
        )
    ).where(size("rest") > 0)
    min_support = math.ceil(
        min_support_ratio * (baskets.agg(F.sum("weight")).first()[0] or 0)
    )

    prefixes = baskets.withColumn("itemset", empty_id_array())
    levels = []
    for _ in range(max_size):
        candidates = prefixes.select(
            "*", posexplode("rest").alias("position", "id")
        ).select(
            concat("itemset", array("id")).alias("itemset"),
            F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
            "weight",
        )
        frequent = materialize(
            candidates.groupBy("itemset")
            .agg(F.sum("weight").alias("support"))
            .where(col("support") >= min_support)
        )
        levels.append(frequent)
        prefixes = candidates.join(frequent, "itemset", "left_semi")
    return reduce(DataFrame.unionByName, levels)
