"""Fixed schemas of the raw inputs and of the cleaned and published tables.

Codes are text everywhere: leading zeros and Corsica's 2A/2B must survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

SALES_RAW_COLUMNS = [
    "id_mutation", "date_mutation", "numero_disposition", "nature_mutation", "valeur_fonciere",
    "adresse_numero", "adresse_nom_voie", "code_postal", "code_commune", "nom_commune",
    "code_departement", "id_parcelle", "lot1_numero", "nombre_lots", "type_local",
    "surface_reelle_bati", "nombre_pieces_principales", "nature_culture", "surface_terrain",
    "longitude", "latitude", "year", "departement",
]
SALES_RAW = T.StructType([T.StructField(c, _S) for c in SALES_RAW_COLUMNS])

COMMUNE_ENTRY = T.StructType([
    T.StructField("code", _S), T.StructField("nom", _S),
    T.StructField("codeDepartement", _S), T.StructField("codeRegion", _S),
])


def cube_schema(dimensions: list[str]) -> T.StructType:
    """Envelope of one statistical cube document; cubes differ by their dimensions only."""
    obs = T.StructType([
        T.StructField("dimensions", T.StructType([T.StructField(d, _S) for d in dimensions])),
        T.StructField("measures", T.StructType([
            T.StructField("OBS_VALUE_NIVEAU", T.StructType([T.StructField("value", T.DoubleType())])),
        ])),
    ])
    return T.StructType([
        T.StructField("dataset", _S),
        T.StructField("year", T.LongType()),
        T.StructField("departement", _S),
        T.StructField("communes", T.ArrayType(COMMUNE_ENTRY)),
        T.StructField("observations", T.ArrayType(obs)),
    ])


CENSUS_DIMENSIONS = ["GEO", "SEX", "AGE", "RP_MEASURE", "TIME_PERIOD"]
INCOME_DIMENSIONS = ["GEO", "TIME_PERIOD", "UNIT_MEASURE", "FILOSOFI_MEASURE"]
AMENITY_DIMENSIONS = ["GEO", "FACILITY_DOM", "FACILITY_SDOM", "FACILITY_TYPE", "TIME_PERIOD"]
CENSUS_CUBE = cube_schema(CENSUS_DIMENSIONS)
INCOME_CUBE = cube_schema(INCOME_DIMENSIONS)
AMENITY_CUBE = cube_schema(AMENITY_DIMENSIONS)

COMMUNE_REGISTRY = T.StructType([
    T.StructField("code", _S), T.StructField("nom", _S),
    T.StructField("code_departement", _S), T.StructField("code_region", _S),
])

STATION_RECORDS = T.StructType([
    T.StructField("nom", _S), T.StructField("codes_uic", _S), T.StructField("codeinsee", _S),
    T.StructField("segment_drg", _S),
    T.StructField("position_geographique", T.StructType([
        T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()),
    ])),
])
STATION_TRAFFIC = T.StructType([
    T.StructField("code_uic_complet", _S),
    T.StructField("total_voyageurs_2024", T.LongType()),
    T.StructField("total_voyageurs_2023", T.LongType()),
    T.StructField("total_voyageurs_2022", T.LongType()),
])

BOUNDARY_FILES = T.StructType([T.StructField("departement", _S), T.StructField("geojson", _S)])

LANDED_FILES = T.StructType([
    T.StructField("uri", _S), T.StructField("dataset", _S), T.StructField("year", T.IntegerType()),
    T.StructField("departement", _S), T.StructField("size_bytes", T.LongType()),
    T.StructField("sha256", _S), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("record_count", T.LongType()),
])

# One row per copy of a file that arrived in a landing folder.
LANDING_OBJECTS = T.StructType([
    T.StructField("object_key", _S), T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

CHECK_RESULT = T.StructType([
    T.StructField("name", _S), T.StructField("type", _S), T.StructField("severity", _S),
    T.StructField("passed", T.BooleanType()), T.StructField("observed", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("detail", _S),
])
QUALITY_REPORTS = T.StructType([
    T.StructField("object_key", _S), T.StructField("dataset", _S),
    T.StructField("checked_at", T.TimestampType()), T.StructField("total_rows", T.LongType()),
    T.StructField("checks", T.ArrayType(CHECK_RESULT)),
])

BUYER_PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("budget_total", T.DoubleType()), T.StructField("surface", T.DoubleType()),
    T.StructField("weight_budget", T.IntegerType()), T.StructField("weight_transport", T.IntegerType()),
    T.StructField("weight_services", T.IntegerType()), T.StructField("weight_youth", T.IntegerType()),
    T.StructField("desserte_min", _S), T.StructField("equipement_min", _S),
    T.StructField("distance_gare_max_km", T.DoubleType()),
])

RAW_TABLES = {
    "property_mutations": SALES_RAW,
    "commune_registry": COMMUNE_REGISTRY,
    "census_cubes": CENSUS_CUBE,
    "income_cubes": INCOME_CUBE,
    "amenity_cubes": AMENITY_CUBE,
    "station_records": STATION_RECORDS,
    "station_traffic": STATION_TRAFFIC,
    "boundary_files": BOUNDARY_FILES,
    "landed_files": LANDED_FILES,
    "landing_objects": LANDING_OBJECTS,
    "quality_reports": QUALITY_REPORTS,
    "buyer_profiles": BUYER_PROFILES,
}

# ---- cleaned (Silver) tables ---------------------------------------------------------------

SALES_SILVER = T.StructType([
    T.StructField("id_mutation", _S), T.StructField("date_mutation", T.DateType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("code_commune", _S), T.StructField("code_departement", _S),
    T.StructField("nom_commune", _S), T.StructField("type_local", _S),
    T.StructField("surface_reelle_bati", T.DoubleType()),
    T.StructField("nombre_pieces_principales", T.IntegerType()),
    T.StructField("valeur_fonciere", T.DoubleType()), T.StructField("prix_m2", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
])
CENSUS_SILVER = T.StructType([
    T.StructField("code_insee", _S), T.StructField("nom_commune", _S),
    T.StructField("code_departement", _S), T.StructField("code_region", _S),
    T.StructField("population", T.IntegerType()), T.StructField("year", T.LongType()),
])
INCOME_SILVER = T.StructType([
    T.StructField("code_insee", _S), T.StructField("code_departement", _S),
    T.StructField("revenu_median", T.DoubleType()), T.StructField("year", T.LongType()),
])
AGE_SEX_SILVER = T.StructType([
    T.StructField("code_insee", _S), T.StructField("sex", _S), T.StructField("age_band", _S),
    T.StructField("population", T.IntegerType()), T.StructField("year", T.LongType()),
])
AMENITY_SILVER = T.StructType([
    T.StructField("code_insee", _S), T.StructField("facility_dom", _S),
    T.StructField("facility_type", _S), T.StructField("nb", T.IntegerType()),
    T.StructField("year", T.LongType()),
])
STATIONS_SILVER = T.StructType([
    T.StructField("code_uic", _S), T.StructField("nom_gare", _S), T.StructField("code_commune", _S),
    T.StructField("segment_drg", _S), T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("frequentation", T.IntegerType()),
    T.StructField("frequentation_year", T.ShortType()),
])
REFERENTIAL = T.StructType([
    T.StructField("code_insee", _S), T.StructField("nom_commune", _S),
    T.StructField("code_departement", _S), T.StructField("code_region", _S),
])
