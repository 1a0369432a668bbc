"""Add expensive columns without re-evaluating their expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream references.

    With ``withColumn``, the optimizer inlines the expression into every filter on the column, and
    even into lambdas, where it runs once per array element. A generator prevents this inlining.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))
