"""Written findings and summaries per commune, in French, as column expressions over the enriched table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.text import fr_dec, fr_eur_m2, fr_int

# From these differences on, a finding counts as good or bad news rather than neutral.
PRICE_GAP, TREND_GAP = 10, 2
NEAR_KM = 10
# Shops, health and teaching facilities for 1,000 inhabitants.
WELL_EQUIPPED, BADLY_EQUIPPED = 20, 5


def narrative_inputs(enriched: DataFrame, change: DataFrame, headline: DataFrame) -> DataFrame:
    """Enriched rows with their price change over recent months and the national price and affordability."""
    nation = headline.select(F.struct("prix_m2_median", "affordability_years")).scalar()
    joined = enriched.join(change, "code_commune", "left").withColumn("nation", nation)
    gap = F.when(F.col("nation.prix_m2_median") > 0, (F.col("prix_m2_median") / F.col("nation.prix_m2_median") - 1) * 100)
    return joined.withColumn("price_gap", F.round(gap).cast("long"))


def _counted(number: str, one: str, many: str) -> Column:
    return F.concat(fr_int(number), F.when(F.col(number) < 2, f" {one}").otherwise(f" {many}"))


def _tone(good: Column, bad: Column) -> Column:
    return F.when(good, "positive").when(bad, "warning").otherwise("neutral")


def _finding(category: str, title: str, tone: Column, *parts: Column | str) -> Column:
    """A finding, or null where any part of its text is unknown."""
    text = F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    fields = F.lit(category).alias("category"), F.lit(title).alias("title"), tone.alias("tone"), text.alias("text")
    return F.when(text.isNotNull(), F.struct(*fields))


def _versus_nation() -> Column:
    gap = F.col("price_gap")
    more = F.when(gap > 0, " % de plus").otherwise(" % de moins")
    return F.when(gap == 0, "autant que dans le pays").otherwise(F.concat(F.abs(gap).cast("string"), more, F.lit(" que dans le pays")))


def insights(inputs: DataFrame) -> DataFrame:
    """Up to six findings per commune: category, title, tone (positive, neutral or warning) and text.

    A finding whose figures are missing is left out.
    """
    c = F.col
    years, nation = c("affordability_years"), c("nation.affordability_years")
    facilities = sum(F.coalesce(n, F.lit(0)) for n in ("nb_commerces", "nb_sante", "nb_enseignement"))
    density = F.when((c("population") > 0) & c("niveau_equipement").isNotNull(), facilities * 1000 / c("population"))
    station = F.when(c("nb_gares") > 0, F.concat(F.lit("On prend le train sur place : "), _counted("nb_gares", "gare", "gares"), F.lit("."))).otherwise(
        F.concat(F.lit("Pour prendre le train, il faut aller à "), c("gare_proche_nom"), F.lit(", à "), fr_dec("distance_gare_km"), F.lit(" km."))
    )
    change = c("trend_pct")
    direction = F.when(change > 0, "plus cher").when(change < 0, "moins cher").otherwise("au même prix")
    size = F.when(change == 0, "").otherwise(F.concat(F.lit(" ("), F.abs(change).cast("string"), F.lit(" %)")))
    found = F.array(
        _finding("affordability", "Effort d'achat", _tone(years < nation, years > nation),
                 "Acheter 70 m² demande ", fr_dec(years), " fois le revenu annuel médian, contre ", fr_dec(nation), " en France."),
        _finding("market", "Prix et ventes", _tone(c("price_gap") <= -PRICE_GAP, c("price_gap") >= PRICE_GAP),
                 _counted("nb_transactions", "logement vendu", "logements vendus"), " à ", fr_eur_m2("prix_m2_median"), ", ", _versus_nation(), "."),
        _finding("transport", "Train", _tone(c("nb_gares") > 0, c("distance_gare_km") > NEAR_KM), station),
        _finding("amenities", "Services", _tone(density >= WELL_EQUIPPED, density < BADLY_EQUIPPED),
                 "Commerces, soins et écoles : ", fr_dec(density), " pour 1 000 habitants."),
        _finding("demographics", "Âges", _tone(c("pct_moins25") > c("pct_65plus"), F.lit(False)),
                 "Les moins de 25 ans sont ", fr_dec("pct_moins25"), " %, les 65 ans et plus ", fr_dec("pct_65plus"), " %."),
        _finding("trend", "Évolution", _tone(change <= -TREND_GAP, change >= TREND_GAP),
                 "Un achat revient ", direction, " qu'il y a ", c("trend_months").cast("string"), " mois de ventes", size, "."),
    )
    return inputs.select("code_commune", F.inline(F.array_compact(found)))


def summary_text(inputs: DataFrame) -> DataFrame:
    """Two sentences per commune: its prices, then trains, services and ages; unknown figures are left out."""
    c = F.col
    verdict = F.concat(F.lit(", marché "), F.lower("affordability_class"))
    price = F.concat(F.lit("le mètre carré se vend "), fr_eur_m2("prix_m2_median"), F.coalesce(F.concat(F.lit(", "), _versus_nation()), F.lit("")))
    first = F.concat(c("nom_commune"), F.coalesce(verdict, F.lit("")), F.lit(" : "), F.coalesce(price, F.lit("aucun prix connu")), F.lit("."))
    notes = F.concat_ws(
        " ; ",
        F.concat(F.lit("train : "), F.lower("desserte_class")),
        F.concat(F.lit("services : "), F.lower("niveau_equipement")),
        F.concat(F.lit("moins de 25 ans : "), fr_dec("pct_moins25"), F.lit(" %")),
    )
    second = F.when(notes != "", F.concat(F.lit(" Sur place, "), notes, F.lit("."))).otherwise("")
    return inputs.select("code_commune", "nom_commune", F.concat(first, second).alias("summary"))
