"""What each corrected copy of a landed sale file changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.operators.sales import CLEANED_COLUMNS, SALES_SILVER_COLUMNS, clean_sales
from terroir.sources.landing import SALE_FILE, copy_order, count_sales, sale_rows


def sale_file_changes(objects: DataFrame) -> DataFrame:
    """Sales ``added``, ``withdrawn`` or ``changed`` by each readable copy of a file, against the readable copy before it.

    Every copy is cleaned on its own.  Of copies that arrived at the same time, one counts: that with the greatest digest.
    """
    files = objects.filter(F.col("object_key").rlike(SALE_FILE)).select("object_key", copy_order().alias("o"), "content")
    files = files.select("object_key", "o.*", "content")
    readable = count_sales(files).filter("record_count is not null")
    copies = readable.groupBy("object_key", "modified_at").agg(F.max("sha256").alias("sha256"))
    in_turn = Window.partitionBy("object_key").orderBy("modified_at")  # a file has a few copies
    copies = copies.select("*", F.row_number().over(in_turn).alias("copy"), F.lead("modified_at").over(in_turn).alias("next_at"))
    chosen = files.join(F.broadcast(copies), ["object_key", "modified_at", "sha256"]).dropDuplicates(["object_key", "copy"])
    rows = sale_rows(chosen.select("object_key", "modified_at", "copy", "next_at", "content"), CLEANED_COLUMNS)
    # cleaning looks for single dwellings by sale; here these are the sales of one copy
    keep = ("object_key", "modified_at", "copy", "next_at", "sale")
    rows = rows.withColumn("sale", F.col("id_mutation")).withColumn("id_mutation", F.concat_ws("\n", "object_key", "copy", "sale"))
    cleaned = clean_sales(rows, keep).withColumn("row", F.struct(*[c for c in SALES_SILVER_COLUMNS if c != "id_mutation"]))
    later = cleaned.filter("copy > 1").select("object_key", "modified_at", F.col("sale").alias("id_mutation"), F.col("row").alias("new"))
    earlier = cleaned.filter("next_at is not null").select(
        "object_key", F.col("next_at").alias("modified_at"), F.col("sale").alias("id_mutation"), F.col("row").alias("old"))
    both = later.join(earlier, ["object_key", "modified_at", "id_mutation"], "full").filter(~F.col("new").eqNullSafe(F.col("old")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    return both.select(
        "object_key", "modified_at", "id_mutation", change.alias("change"), F.col("old.date_mutation").alias("old_date"),
        F.col("new.date_mutation").alias("new_date"), F.col("old.valeur_fonciere").alias("old_value"), F.col("new.valeur_fonciere").alias("new_value"))
