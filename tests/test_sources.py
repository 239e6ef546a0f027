"""Sources and sinks: JSON envelopes, record lists, file manifests, declared sources, JDBC reload."""

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from terroir.operators import cubes
from terroir.plans.warehouse import JdbcTarget
from terroir.sources import schemas as S
from terroir.sources.bronze import cube_json_scan, file_manifest, records_json_scan
from terroir.sources.declared import SourceSpec, declared_source


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cube_json_documents_flatten_like_the_table(spark, small, tmp_path):
    table = spark.read.schema(S.CENSUS_CUBE).parquet(f"{small}/census_cubes.parquet")
    folder = tmp_path / "insee"
    for i, row in enumerate(table.toJSON().collect()):
        doc = json.loads(row)
        (folder / f"year={doc['year']}" / f"departement={doc['departement']}").mkdir(parents=True, exist_ok=True)
        path = folder / f"year={doc['year']}" / f"departement={doc['departement']}" / f"population-{i}.json"
        path.write_text(json.dumps(doc, indent=2, ensure_ascii=False))
    scanned = cube_json_scan(spark, str(folder), S.CENSUS_CUBE).select(*S.CENSUS_CUBE.fieldNames())
    a = cubes.flatten_cube(scanned)
    b = cubes.flatten_cube(table)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_records_envelope_reads_one_row_per_record(spark, small, tmp_path):
    stations = spark.read.schema(S.STATION_RECORDS).parquet(f"{small}/station_records.parquet")
    records = [json.loads(r) for r in stations.toJSON().collect()]
    path = tmp_path / "gares.json"
    path.write_text(json.dumps({"records": records}, indent=1, ensure_ascii=False))
    got = records_json_scan(spark, str(path), S.STATION_RECORDS)
    assert got.exceptAll(stations).count() == 0 and stations.exceptAll(got).count() == 0


def test_file_manifest_hashes_each_landed_file(spark, tmp_path):
    folder = tmp_path / "dvf" / "year=2023" / "departement=2A"
    folder.mkdir(parents=True)
    # made-up bytes standing in for a landed sale file
    payload = b"id_mutation,date_mutation\n2023-1,2023-01-02\n"
    (folder / "2A.csv.gz").write_bytes(payload)
    row = file_manifest(spark, str(tmp_path / "dvf"), "dvf", "2024-01-01 00:00:00").first()
    assert (row.dataset, row.year, row.departement, row.size_bytes) == ("dvf", 2023, "2A", len(payload))
    assert row.sha256 == hashlib.sha256(payload).hexdigest()


def test_declared_source_and_jdbc_truncate_reload(spark, small, tmp_path):
    parquet = declared_source(spark, SourceSpec(path=f"{small}/commune_registry.parquet", schema=S.COMMUNE_REGISTRY))
    assert parquet.count() > 0
    # an embedded, in-process database: no server and no port
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    target = JdbcTarget(url, props)
    first = parquet.select("code", "nom")
    target.publish(first, "COMMUNES")
    target.publish(first.limit(3), "COMMUNES")
    back = declared_source(spark, SourceSpec(format="jdbc", url=url, table="COMMUNES", properties=props))
    assert back.count() == 3 and back.columns == ["code", "nom"]


def test_json_document_profile_counts_files(spark, small, tmp_path):
    from terroir.sources.bronze import json_document_profile

    table = spark.read.schema(S.AMENITY_CUBE).parquet(f"{small}/amenity_cubes.parquet").limit(4)
    docs = [json.loads(r) for r in table.toJSON().collect()]
    for i, d in enumerate(docs):
        (tmp_path / f"bpe-{i}.json").write_text(json.dumps(d, indent=2))
    summary, sample, schema = json_document_profile(spark, str(tmp_path), sample=2)
    row = summary.first()
    assert row.n_files == len(docs)
    assert row.n_files_with_observations == sum(1 for d in docs if d.get("observations"))
    assert sample.count() == 2 and "observations" in schema
