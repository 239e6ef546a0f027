"""Findings, summaries and the group of sales without a commune code, on hand-written rows."""

from terroir.operators import narrative

COLUMNS = (
    "code_commune string, nom_commune string, prix_m2_median double, nb_transactions long, affordability_years double, "
    "affordability_class string, nb_gares long, desserte_class string, gare_proche_nom string, distance_gare_km double, "
    "nb_commerces long, nb_sante long, nb_enseignement long, niveau_equipement string, population double, pct_moins25 double, pct_65plus double"
)


def inputs(spark):
    rows = [
        ("1", "Aix", 1500.0, 1, 3.0, "Abordable", 1, "Desservie", None, 0.0, 30, 5, 5, "Bien équipée", 1000.0, 30.0, 20.0),
        ("2", "Bex", 2000.0, 20, 9.5, "Tendu", 0, "Non desservie", "Aix", 12.5, 1, 0, 0, "Sous-équipée", 1000.0, 10.0, 40.0),
        ("3", "Cry", *[None] * 15),
    ]
    change = spark.createDataFrame([("1", 0, 4), ("2", 5, 12)], "code_commune string, trend_pct long, trend_months long")
    nation = spark.createDataFrame([(2000.0, 5.0)], "prix_m2_median double, affordability_years double")
    return narrative.narrative_inputs(spark.createDataFrame(rows, COLUMNS), change, nation)


def test_findings_have_the_right_tone_and_words(spark):
    found = {(r.code_commune, r.category): (r.tone, r.text) for r in narrative.insights(inputs(spark)).collect()}
    assert len(found) == 12 and not any(code == "3" for code, _ in found)
    assert found["1", "market"] == ("positive", "1 logement vendu à 1\u202f500 €/m², 25 % de moins que dans le pays.")
    assert found["2", "market"] == ("neutral", "20 logements vendus à 2\u202f000 €/m², autant que dans le pays.")
    assert found["1", "transport"] == ("positive", "On prend le train sur place : 1 gare.")
    assert found["2", "transport"] == ("warning", "Pour prendre le train, il faut aller à Aix, à 12,5 km.")
    assert [found["2", k][0] for k in ("affordability", "amenities", "demographics", "trend")] == ["warning", "warning", "neutral", "warning"]
    assert found["1", "trend"][1] == "Un achat revient au même prix qu'il y a 4 mois de ventes."


def test_summary_leaves_out_what_is_unknown(spark):
    said = {r.code_commune: r.summary for r in narrative.summary_text(inputs(spark)).collect()}
    assert said["3"] == "Cry : aucun prix connu."
    assert said["1"].startswith("Aix, marché abordable : le mètre carré se vend 1\u202f500 €/m², 25 % de moins")
    assert said["1"].endswith(" Sur place, train : desservie ; services : bien équipée ; moins de 25 ans : 30 %.")
