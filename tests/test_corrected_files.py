"""Corrected, emptied and repeated sale files, by the job that keeps the cleaned sales table up to date."""

import pytest

from pyspark.sql import functions as F

from terroir.plans import jobs, sales_table
from terroir.sources.schemas import SALES_RAW_COLUMNS

# Made-up sales: (source file year, department, sale, date, price).
FIRST = [
    ("2023", "75", "a", "2023-03-01", "300000"),
    ("2023", "75", "b", "2022-12-30", "310000"),
    ("2023", "13", "c", "2023-05-01", "200000"),
    ("2024", "75", "d", "2024-01-05", "320000"),
]


def _write(spark, folder, rows):
    raw = spark.createDataFrame(rows, "year string, departement string, id_mutation string, date_mutation string, valeur_fonciere string")
    fixed = {"nature_mutation": "Vente", "type_local": "Appartement", "surface_reelle_bati": "60", "nombre_pieces_principales": "3"}
    raw = raw.withColumns({k: F.lit(v) for k, v in fixed.items()})
    raw = raw.withColumns({"code_departement": F.col("departement"), "code_commune": F.concat("departement", F.lit("056"))})
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in SALES_RAW_COLUMNS if c not in raw.columns})
    raw.select(*SALES_RAW_COLUMNS).write.mode("overwrite").parquet(f"{folder}/property_mutations.parquet")


def _sales(spark, tmp_path):
    table = jobs.sales_incremental_refresh(spark, str(tmp_path / "source"), str(tmp_path / "lake"))
    return sorted((r.id_mutation, r.year, int(r.valeur_fonciere)) for r in table.collect())


ALL = [("a", 2023, 300000), ("b", 2022, 310000), ("c", 2023, 200000), ("d", 2024, 320000)]


@pytest.mark.parametrize(
    "corrected, expected",
    [
        (FIRST, ALL),
        ([("2023", "75", "a", "2024-03-01", "300000"), *FIRST[1:]], [("a", 2024, 300000), *ALL[1:]]),
        ([("2023", "75", "a", "2023-03-01", "400000"), *FIRST[1:]], [("a", 2023, 400000), *ALL[1:]]),
        ([FIRST[0], *FIRST[2:]], [ALL[0], *ALL[2:]]),
        (FIRST[2:], ALL[2:]),
        ([*FIRST, ("2025", "2A", "e", "2025-01-01", "250000")], [*ALL, ("e", 2025, 250000)]),
    ],
    ids=["same again", "moved to another year", "new price", "sale removed", "file emptied", "new file"],
)
def test_a_file_that_arrives_again_replaces_its_rows(spark, tmp_path, corrected, expected):
    _write(spark, tmp_path / "source", FIRST)
    assert _sales(spark, tmp_path) == ALL
    _write(spark, tmp_path / "source", corrected)
    assert _sales(spark, tmp_path) == expected
    assert _sales(spark, tmp_path) == expected


def test_a_stop_before_the_new_partitions_are_in_place(spark, tmp_path, monkeypatch):
    _write(spark, tmp_path / "source", FIRST)
    _sales(spark, tmp_path)
    _write(spark, tmp_path / "source", [("2023", "75", "a", "2024-03-01", "300000"), *FIRST[2:]])
    finish, calls = sales_table.finish_replacement, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        finish(*args)

    with monkeypatch.context() as patch:
        patch.setattr(sales_table, "finish_replacement", stop)
        with pytest.raises(Exception, match="stopped"):
            _sales(spark, tmp_path)
    assert _sales(spark, tmp_path) == [("a", 2024, 300000), *ALL[2:]]


def test_the_whole_table_cleaned_again_drops_stale_partitions(spark, tmp_path):
    source, lake = str(tmp_path / "source"), str(tmp_path / "lake")
    _write(spark, source, FIRST)
    assert jobs.sales_silver_build(spark, source, lake).count() == 4
    _write(spark, source, [("2023", "75", "a", "2024-03-01", "300000")])
    assert [(r.id_mutation, r.year) for r in jobs.sales_silver_build(spark, source, lake).collect()] == [("a", 2024)]
