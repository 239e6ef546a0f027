"""Files of a landing folder: sales refreshed as copies arrive, statistics from documents, file status."""

import datetime as dt
import gzip
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from terroir.operators.corrections import sale_file_changes
from terroir.operators.ingest import landed_file_status
from terroir.operators.sales import clean_sales
from terroir.plans import jobs, landed_statistics, queries
from terroir.plans.warehouse import Warehouse
from terroir.sources import schemas as S
from terroir.sources.landing import landing_folder, sale_rows
from terroir.streaming.landed_sales import refresh_landed_sales

HEADER = "id_mutation,date_mutation,nature_mutation,valeur_fonciere,code_commune,nom_commune,code_departement,type_local,surface_reelle_bati,nombre_pieces_principales,longitude,latitude"
SCHEMA = "object_key string, modified_at timestamp, content binary"


def sale(i, date="2023-05-01", value=200000, kind="Maison"):
    return f'{i},{date},Vente,{value},44001,"Le ""Bourg"", bas",44,{kind},100,4,,47.1'


def packed(*lines):
    return gzip.compress("\n".join([HEADER, *lines, ""]).encode())


def at(day):
    return dt.datetime(2024, 1, day)


@pytest.fixture
def folder(spark, tmp_path):
    """Adds file copies to a landing table and refreshes the sales; returns prices by sale."""
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")

    def arrive(*copies):
        if copies:
            rows = [(f"dvf/year={y}/departement=44/{name}.csv.gz", at(day), content) for y, name, day, content in copies]
            spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        table = refresh_landed_sales(spark, landing, root)
        found = table.sales().collect()
        assert len({r.id_mutation for r in found}) == len(found)
        return {r.id_mutation: (r.year, r.valeur_fonciere) for r in found}, table

    return arrive


def test_corrected_damaged_late_and_empty_copies(folder):
    first = packed(sale("a"), sale("b"), sale("c", "2022-12-30"), sale("d"), sale("d", kind="Appartement"))
    found, table = folder((2023, "44", 1, first), (2022, "44", 1, packed(sale("e", "2022-02-02"), sale("b2", "2022-03-03"))))
    assert found == {"a": (2023, 2e5), "b": (2023, 2e5), "c": (2022, 2e5), "e": (2022, 2e5), "b2": (2022, 2e5)}
    # a withdrawn, b repriced, c redated, one of two rows of d gone: it is a single dwelling now
    corrected = packed(sale("b", value=300000), sale("c", "2023-01-02"), sale("d"))
    found, table = folder((2023, "44", 5, corrected), (2023, "44", 9, first[:40]), (2023, "44", 8, b"no gzip"))
    assert found == {"b": (2023, 3e5), "c": (2023, 2e5), "d": (2023, 2e5), "e": (2022, 2e5), "b2": (2022, 2e5)}
    assert {r.modified_at for r in table.unreadable().collect()} == {at(9), at(8)}
    # an older copy that arrives late, and the current one again, change nothing
    assert folder((2023, "44", 3, first), (2023, "44", 5, corrected))[0] == found
    assert folder()[0] == found
    # another file holds a second dwelling of the same sale, which drops it; a header alone empties a file
    found, _ = folder((2024, "44", 6, packed(sale("e", "2022-02-02", kind="Appartement"))), (2023, "44", 7, packed()))
    assert found == {"b2": (2022, 2e5)}
    found, table = folder((2024, "44", 7, gzip.compress(b"")))
    assert found == {"b2": (2022, 2e5)} and table.unreadable().count() == 3


def test_a_batch_that_runs_again_changes_nothing(spark, folder):
    _, table = folder((2023, "44", 1, packed(sale("a"), sale("b"))))
    copies = [("dvf/year=2023/departement=44/44.csv.gz", at(2), packed(sale("b", value=250000), sale("c")))]
    batch = spark.createDataFrame(copies, SCHEMA)
    for _ in range(2):  # as after a stop between the work and the note that it is done
        table.add(batch, 1)
        assert {(r.id_mutation, r.valeur_fonciere) for r in table.sales().collect()} == {("b", 2.5e5), ("c", 2e5)}


def test_fields_of_sale_files(spark):
    # made up for the test: quotes, a line break inside a field, columns in another order, a short record
    text = 'nom,id_mutation,other\n"a ""b"", c",1,x\n"two\nlines",2,""\n\nlast,3\n'
    files = spark.createDataFrame([("k", gzip.compress(text.encode())), ("bad", b""), ("none", gzip.compress(b"1,2\n3,4\n"))], "key string, content binary")
    rows = sorted(tuple(r) for r in sale_rows(files, ["id_mutation", "nom", "other", "absent"]).collect())
    assert rows == [("k", "1", 'a "b", c', "x", None), ("k", "2", "two\nlines", None, None), ("k", "3", "last", None, None)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_landed_sales_equal_cleaning_all_current_files(spark, data_root, tmp_path, size):
    source = os.path.join(data_root, size)
    objects = spark.read.parquet(f"{source}/landing_objects.parquet").filter("object_key like 'dvf/%.csv.gz'").collect()
    current = {}
    for r in objects:
        try:
            text = gzip.decompress(bytes(r.content))
        except (OSError, EOFError):
            continue
        order = (r.modified_at, hashlib.sha256(r.content).hexdigest())
        if text and order > current.get(r.object_key, ((dt.datetime.min, ""), b""))[0]:
            current[r.object_key] = (order, bytes(r.content))
    files = spark.createDataFrame([(k, c) for k, (_, c) in current.items()], "object_key string, content binary")
    raw = sale_rows(files, [c for c in S.SALES_RAW_COLUMNS if c not in ("year", "departement")])
    expected = sorted(map(str, clean_sales(raw).collect()))
    assert sorted(map(str, jobs.landed_sales_refresh(spark, source, str(tmp_path)).collect())) == expected and expected


def test_statistics_of_documents(spark, tmp_path):
    """The latest valid copy of a document counts; the tables equal those cleaned from the same documents as rows."""
    def cube(geo, value, year=2021):
        dims = {"GEO": geo, "SEX": "_T", "AGE": "_T", "RP_MEASURE": "POP", "TIME_PERIOD": "2021"}
        body = {"dataset": "insee", "year": year, "departement": "44", "observations": [{"dimensions": dims, "measures": {"OBS_VALUE_NIVEAU": {"value": value}}}]}
        return json.dumps(body).encode()

    key = "insee/year=2021/departement=44/44.json"
    stations = {"records": [{"nom": "Gare", "codes_uic": "87;88", "codeinsee": "1001", "segment_drg": "A"}]}
    rows = [
        (key, at(1), cube("2021-COM-44001", 10.4)), (key, at(2), cube("2021-COM-44001", 20.6)), (key, at(3), cube("2021-COM-44001", 30)[:-9]),
        ("insee/year=2021/departement=44/_manifest.json", at(3), b"{}"),
        ("sncf/gares.json", at(1), json.dumps(stations).encode()),
        ("sncf/frequentation.json", at(1), b'{"records": [{"code_uic_complet": "87", "total_voyageurs_2023": 5}]}'),
    ]
    registry = spark.createDataFrame([("44001", "Bourg", "44", "52")], S.COMMUNE_REGISTRY)
    wh = Warehouse(spark, str(tmp_path))
    landed_statistics.build(wh, spark.createDataFrame(rows, SCHEMA), registry)
    found = {tuple(r) for r in landed_statistics.cleaned_values(wh).collect()}
    assert found == {("insee", 2021, "44001", "population", 21.0), ("sncf_gares", 2023, "87", "frequentation", 5.0)}
    assert [tuple(r) for r in spark.read.parquet(wh.path("unreadable_documents")).collect()] == [(key, at(3))]


def test_file_status_in_a_table_and_in_a_real_folder(spark, tmp_path):
    good, other = packed(sale("a"), sale("b")), b'{"observations": [1, 2, 3]}'

    def note(key, content, size=None):
        return json.dumps({"bronze_uri": f"s3://bronze/{key}", "bytes": size or len(content), "sha256": hashlib.sha256(content).hexdigest().upper()}).encode()

    files = {
        "dvf/year=2023/departement=2A/2A.csv.gz": good,
        "dvf/year=2023/departement=2A/_manifest.json": note("dvf/year=2023/departement=2A/2A.csv.gz", good),
        "bpe/year=2024/departement=44/44.json": other,
        "bpe/year=2024/departement=44/_manifest.json": note("bpe/year=2024/departement=44/44.json", other, 1),
        "dvf/year=2023/departement=01/01.csv.gz": good[:30],
        "dvf/year=2022/departement=01/_manifest.json": note("dvf/year=2022/departement=01/01.csv.gz", good),
        "sncf/_manifest_gares.json": b"{cut",
        "sncf/gares.json": b'{"records": []}',
        "notes.txt": b"",
    }
    table = spark.createDataFrame([(k, at(2), c) for k, c in files.items()] + [("sncf/gares.json", at(1), b"old")], SCHEMA)
    found = {r.object_key: r for r in landed_file_status(table).collect()}
    assert {k: (r.status, r.record_count) for k, r in found.items()} == {
        "dvf/year=2023/departement=2A/2A.csv.gz": ("ok", 2),
        "bpe/year=2024/departement=44/44.json": ("changed", 3),
        "dvf/year=2023/departement=01/01.csv.gz": ("unlisted", None),
        "dvf/year=2022/departement=01/01.csv.gz": ("missing", None),
        "sncf/gares.json": ("unlisted", 0),
        "notes.txt": ("unlisted", None),
    }
    own = found["dvf/year=2023/departement=2A/2A.csv.gz"]
    assert (own.dataset, own.year, own.departement, own.size_bytes) == ("dvf", 2023, "2A", len(good))
    for key, content in files.items():
        path = tmp_path / "folder" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    real = landed_file_status(landing_folder(spark, str(tmp_path / "folder")))
    assert sorted(map(str, real.collect())) == sorted(map(str, found.values()))


def test_release_from_the_landing_folder_is_served(spark, data_root, tmp_path):
    source, root = os.path.join(data_root, "sf0.01"), str(tmp_path)
    first = sorted(jobs.landed_gold_release(spark, source, root).collect())
    assert len(first) == 8 and all(r.released and r.n_built > 0 for r in first)
    served = queries.city_listing(spark, f"{root}/landed").collect()
    # a gate that fails keeps the earlier version whole
    again = sorted(jobs.landed_gold_release(spark, source, root, min_rows=10**9).collect())
    assert [(r.table_name, r.n_built, r.n_apart, r.released) for r in again] == [(r.table_name, r.n_built, r.n_apart, False) for r in first]
    assert Warehouse(spark, f"{root}/landed").releases.version() == 1
    assert queries.city_listing(spark, f"{root}/landed").collect() == served and served
    cleaned = spark.read.schema(S.SALES_SILVER).parquet(f"{root}/landed/silver/dvf")
    assert Warehouse(spark, f"{root}/landed").read_gold("city_price_trend").agg(F.sum("nb_transactions")).first()[0] == cleaned.filter(
        "code_commune is not null and year is not null").count()


def test_changes_of_corrected_files(spark):
    key = "dvf/year=2023/departement=44/44.csv.gz"
    first = packed(sale("a"), sale("b"), sale("c"), sale("d"), sale("d"))
    second = packed(sale("b", value=300000), sale("c"), sale("d", "2023-06-01"), sale("e"))
    rows = [(key, at(1), first), (key, at(1), first), (key, at(3), second), (key, at(2), first[:50]), (key, at(5), packed()), (key + "x", at(1), second)]
    found = {(r.modified_at.day, r.id_mutation, r.change, r.old_value, r.new_value) for r in sale_file_changes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(3, "a", "withdrawn", 2e5, None), (3, "b", "changed", 2e5, 3e5), (3, "d", "added", None, 2e5), (3, "e", "added", None, 2e5)} | {
        (5, i, "withdrawn", v, None) for i, v in (("b", 3e5), ("c", 2e5), ("d", 2e5), ("e", 2e5))}
