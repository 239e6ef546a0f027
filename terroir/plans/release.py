"""Published tables in numbered versions, each of which becomes current as a whole.

A version's tables are written first.  Then one small file names every published table with the folder that holds it
and its definition; tables that a version doesn't replace keep their entry.  That file appears in one step, so a stop
at any point leaves either the old set of tables or the new one.

Rows with an incomplete key can't be published.  They are stored with the version, in a part of the table of their own.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.session import child_names, write_whole

#: Columns that name a row of each published table.
KEYS = {
    "city_metrics": ["code_commune", "year"],
    "arrondissement_metrics": ["code_arrondissement", "year"],
    "city_price_trend": ["code_commune", "year", "month"],
    "housing_price_by_type": ["code_commune", "type_local"],
    "commune_profile": ["code_commune", "year"],
    "gares": ["code_uic"],
    "commune_transport": ["code_commune"],
    "commune_equipements": ["code_commune"],
}
_APART, _SET = "apart", "tables.json"


class Releases:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, f"{root.rstrip('/')}/releases"

    def _versions(self) -> list[int]:
        return sorted(int(name) for name in child_names(self.spark, self.root) if name.isdigit())

    def version(self) -> int | None:
        """The current version; None before the first release."""
        done = [v for v in self._versions() if _SET in child_names(self.spark, f"{self.root}/{v}")]
        return done[-1] if done else None

    def tables(self) -> dict[str, dict[str, str]]:
        """Folder and definition of every published table."""
        version = self.version()
        if version is None:
            return {}
        return json.loads(self.spark.read.text(f"{self.root}/{version}/{_SET}", wholetext=True).first()[0])

    def next_version(self) -> int:
        return max(self._versions(), default=0) + 1

    def stage(self, version: int, table: str, built: DataFrame, required: list[str]) -> dict[str, str]:
        """Write one table of a version; rows with a null in a ``required`` column are set apart.

        Columns and types are those of the earlier version, if there is one.
        """
        earlier = self.tables().get(table)
        definition = T.StructType.fromJson(json.loads(earlier["definition"])) if earlier else built.schema
        rows = built.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in definition.fields])
        apart = F.greatest(*[F.col(c).isNull() for c in required], F.lit(False)).alias(_APART)
        path = f"{self.root}/{version}/{table}"
        rows.select("*", apart).write.mode("overwrite").partitionBy(_APART).parquet(path)
        return {"path": path, "definition": definition.json()}

    def read_entry(self, entry: dict[str, str], apart: bool = False) -> DataFrame:
        definition = T.StructType.fromJson(json.loads(entry["definition"]))
        rows = self.spark.read.schema(T.StructType([*definition.fields, T.StructField(_APART, T.BooleanType())])).parquet(entry["path"])
        return rows.filter(F.col(_APART) == apart).select(*definition.fieldNames())

    def release(self, version: int, staged: dict[str, dict[str, str]]) -> None:
        """Make the staged tables current, all at once, beside those published earlier."""
        write_whole(self.spark, f"{self.root}/{version}/{_SET}", json.dumps(self.tables() | staged))

    def read(self, table: str, apart: bool = False) -> DataFrame:
        """A published table, or the rows set apart from it."""
        return self.read_entry(self.tables()[table], apart)
