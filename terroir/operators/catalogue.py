"""Column statistics of tables, for a data catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, distinct values, range and mean of numbers, lengths of text.

    The table is turned on its side, so all columns share one aggregate with one distinct count.
    """
    cells = []
    for field in table.schema.fields:
        value = F.col(field.name)
        number = (value + 0).cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        length = F.length(value) if isinstance(field.dataType, T.StringType) else F.lit(None).cast("int")
        exact = (value + 0).cast("string") if isinstance(field.dataType, T.NumericType) else value.cast("string")
        cells.append(F.struct(F.lit(field.name).alias("column_name"), exact.alias("value"), number.alias("number"), length.alias("length")))
    found = table.select(F.inline(F.array(*cells))).groupBy("column_name").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"), F.count_distinct("value").alias("n_distinct"),
        F.min("number").alias("min_value"), F.max("number").alias("max_value"), F.avg("number").alias("mean_value"),
        F.min("length").alias("min_length"), F.max("length").alias("max_length"))
    # an empty table still has its columns
    names = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    return names.join(found, "column_name", "left").na.fill(0, ["n_rows", "n_null", "n_distinct"]).select(
        F.lit(name).alias("table_name"), "*")
