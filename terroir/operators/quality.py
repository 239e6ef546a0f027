"""Data-quality rules evaluated in one pass over a table, gates and stored reports.

A rule yields ``name, type, severity, passed, observed, threshold, detail``.
Percentages are ``100 * n / total`` rounded half-to-even to 4 dp (0 for an
empty table) and pass at or below the threshold.  All metrics of a rule list
come from a single aggregate, so a table is scanned once whatever the number
of rules.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.codes import CODE_PATTERN
from terroir.functions.labels import AFFORDABILITY_CLASSES, EQUIPMENT_LEVELS, SIZE_CLASSES


@dataclass(frozen=True)
class Rule:
    name: str
    type: str
    columns: tuple[str, ...] = ()
    severity: str | None = None
    threshold: float | None = None
    min_rows: int | None = None
    min: float | None = None
    max: float | None = None
    allowed: tuple[str, ...] = ()
    pattern: str | None = None
    ignore_nulls: bool = False
    params: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def column(self) -> str:
        return self.columns[0]


def read_rules(path: str) -> list[Rule]:
    """Rules from a JSON file: a list of objects with the fields of :class:`Rule`."""
    with open(path, encoding="utf-8") as file:
        return [Rule(**{k: tuple(v) if isinstance(v, list) else v for k, v in rule.items()}) for rule in json.load(file)]


KNOWN_TYPES = {"volume", "completeness", "range", "set", "regex", "uniqueness"}


def _violations(rule: Rule) -> Column | None:
    """Count of violating rows for one rule, as an aggregate expression."""
    if rule.type == "range":
        c = F.col(rule.column)
        bad = F.lit(False)
        if rule.min is not None:
            bad = bad | (c < F.lit(rule.min))
        if rule.max is not None:
            bad = bad | (c > F.lit(rule.max))
    elif rule.type == "set":
        c = F.col(rule.column)
        bad = ~c.isin(list(rule.allowed))
    elif rule.type == "regex":
        c = F.col(rule.column)
        bad = ~c.cast("string").rlike(rule.pattern)
    else:
        return None
    null_bad = F.lit(False) if rule.ignore_nulls else c.isNull()
    return F.count_if(F.coalesce(bad, F.lit(False)) | null_bad)


def evaluate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One result row per rule, in list order, from a single aggregate over ``df``."""
    total = F.count(F.lit(1))
    metrics: list[Column] = [total.alias("_total")]
    for i, r in enumerate(rules):
        if r.type == "completeness":
            for j, c in enumerate(r.columns):
                metrics.append(F.count_if(F.col(c).isNull()).alias(f"_m{i}_{j}"))
        elif r.type == "uniqueness":
            key = F.struct(*[F.col(c) for c in r.columns])
            metrics.append(F.count_distinct(key).alias(f"_m{i}"))
        elif r.type in ("range", "set", "regex"):
            metrics.append(_violations(r).alias(f"_m{i}"))
    agg = df.agg(*metrics)

    n = F.col("_total").cast("double")

    def pct(c: Column) -> Column:
        return F.when(n == 0, F.lit(0.0)).otherwise(F.bround(F.lit(100.0) * c.cast("double") / n, 4))

    rows = []
    for i, r in enumerate(rules):
        default_sev = "warning" if r.type in ("uniqueness",) or r.type not in KNOWN_TYPES else "critical"
        severity = F.lit(r.severity or default_sev)
        if r.type == "volume":
            threshold = F.lit(float(r.min_rows if r.min_rows is not None else 1))
            observed = n
            passed = observed >= threshold
        elif r.type not in KNOWN_TYPES:
            threshold = F.lit(0.0)
            observed = F.lit(0.0)
            passed = F.lit(False)
        else:
            threshold = F.lit(float(r.threshold if r.threshold is not None else 0.0))
            if r.type == "completeness":
                observed = F.greatest(*[pct(F.col(f"_m{i}_{j}")) for j in range(len(r.columns))]) \
                    if len(r.columns) > 1 else pct(F.col(f"_m{i}_0"))
            elif r.type == "uniqueness":
                observed = pct(F.col("_total") - F.col(f"_m{i}"))
            else:
                observed = pct(F.col(f"_m{i}"))
            passed = observed <= threshold
        if r.type == "completeness":
            detail = F.lit(r.columns[0])
            for j in range(1, len(r.columns)):
                worse = F.lit(True)
                for k in range(j):
                    worse &= F.col(f"_m{i}_{j}") > F.col(f"_m{i}_{k}")
                detail = F.when(worse, F.lit(r.columns[j])).otherwise(detail)
        elif r.type in KNOWN_TYPES:
            detail = F.concat(observed.cast("string"), F.lit(" vs "), threshold.cast("string"))
        else:
            detail = F.lit(f"unknown rule type: {r.type}")
        rows.append(F.struct(
            F.lit(i + 1).alias("rule_order"), F.lit(r.name).alias("name"), F.lit(r.type).alias("type"),
            severity.alias("severity"), passed.alias("passed"), observed.cast("double").alias("observed"),
            threshold.cast("double").alias("threshold"), detail.alias("detail"),
        ))
    out = agg.select(F.col("_total").alias("total_rows"), F.inline(F.array(*rows)))
    return out.withColumn("status", status(F.col("passed"), F.col("severity")))


def status(passed: Column, severity: Column) -> Column:
    return F.when(passed, "PASS").when(severity == "critical", "FAIL").otherwise("WARN")


class QualityGateFailed(RuntimeError):
    """Raised when a critical rule fails; the caller must not publish."""


def evaluated(results: DataFrame) -> DataFrame:
    """Run the rule aggregate once and keep its few result rows (one per rule) as a small local table.

    A stored report, a verdict and a returned result then reuse the same
    rows instead of scanning the table again.
    """
    return results.sparkSession.createDataFrame(results.collect(), results.schema)


def critical_failures(results: DataFrame) -> int:
    return results.filter(~F.col("passed") & (F.col("severity") == "critical")).count()


def gate_verdict(results: DataFrame) -> DataFrame:
    """Counts of critical failures and warnings and the overall verdict (one row)."""
    return results.agg(
        F.count_if(~F.col("passed") & (F.col("severity") == "critical")).alias("critical_failures"),
        F.count_if(~F.col("passed") & (F.col("severity") != "critical")).alias("warnings"),
    ).withColumn("passed", F.col("critical_failures") == 0)


def enforce(results: DataFrame, dataset: str) -> None:
    """Fail the run on any critical failure (one small aggregate reaches the driver)."""
    verdict = gate_verdict(results).first()
    if verdict is not None and verdict["critical_failures"] > 0:
        raise QualityGateFailed(f"{dataset}: {verdict['critical_failures']} critical quality rule(s) failed")


def report_rows(results: DataFrame, dataset: str, checked_at, object_key: str) -> DataFrame:
    """One stored report row (same layout as the report history) for a result set."""
    checks = F.sort_array(F.collect_list(F.struct(
        "rule_order", "name", "type", "severity", "passed", "observed", "threshold", "detail")))
    return results.groupBy().agg(F.max("total_rows").alias("total_rows"), checks.alias("_c")).select(
        F.lit(object_key).alias("object_key"), F.lit(dataset).alias("dataset"),
        F.lit(checked_at).cast("timestamp").alias("checked_at"), F.col("total_rows").cast("long"),
        F.transform("_c", lambda c: c.dropFields("rule_order")).alias("checks"),
    )


# ---- report history -----------------------------------------------------------------------

# The cleaned sales dataset was once reported under an older key.
DATASET_ALIASES = {"dvf": "dvf_silver"}


def _dataset_key(c: Column) -> Column:
    out = c
    for old, new in DATASET_ALIASES.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return out


def latest_reports(reports: DataFrame) -> DataFrame:
    """Checks of each dataset's most recent report (ties on time go to the greater object key)."""
    dedup = reports.dropDuplicates(["object_key"]).withColumn("dataset", _dataset_key(F.col("dataset")))
    latest = dedup.groupBy("dataset").agg(F.max(F.struct("checked_at", "object_key")).alias("k")).select(
        "dataset", F.col("k.object_key").alias("object_key"))
    chosen = dedup.join(latest, ["dataset", "object_key"])
    rows = chosen.select("dataset", "checked_at", F.explode("checks").alias("c"))
    return rows.select(
        "dataset", "checked_at", "c.name", "c.type", "c.severity", "c.passed", "c.observed", "c.threshold",
        "c.detail", status(F.col("c.passed"), F.col("c.severity")).alias("status"),
    )


def run_summaries(reports: DataFrame) -> DataFrame:
    """Per stored report: critical failures, warnings, number of checks and verdict."""
    dedup = reports.dropDuplicates(["object_key"])
    crit = F.size(F.filter("checks", lambda c: ~c["passed"] & (c["severity"] == "critical")))
    warn = F.size(F.filter("checks", lambda c: ~c["passed"] & (c["severity"] == "warning")))
    return dedup.select(
        "object_key", _dataset_key(F.col("dataset")).alias("dataset"), "checked_at", "total_rows",
        F.coalesce(F.size("checks"), F.lit(0)).cast("int").alias("n_checks"),
        crit.cast("int").alias("critical_failures"), warn.cast("int").alias("warnings"),
        (crit == 0).alias("passed"),
    )


def verdict_changes(reports: DataFrame) -> DataFrame:
    """Every report in which a rule began to fail (``regressed``) or passed again (``recovered``).

    A report is compared with the last earlier one of its dataset that holds the rule.  A few rules hold the whole
    history, so rows are compared within a month first; only the last row of each month is carried to the next.
    """
    runs = reports.dropDuplicates(["object_key"]).select(
        _dataset_key(F.col("dataset")).alias("dataset"), "object_key", "checked_at", F.explode("checks").alias("c"))
    held = runs.filter("c.name is not null and c.passed is not null").groupBy("dataset", F.col("c.name").alias("name"), "checked_at", "object_key")
    held = held.agg(F.min("c.passed").alias("passed")).withColumn("month", F.date_trunc("month", "checked_at"))
    rule, order = ["dataset", "name"], ["checked_at", "object_key"]
    state = F.struct("passed", "checked_at")
    within = held.withColumn("before", F.lag(state).over(Window.partitionBy(*rule, "month").orderBy(*order)))
    last = held.groupBy(*rule, "month").agg(F.max_by(state, F.struct(*order)).alias("last"))
    carried = last.select(*rule, "month", F.lag("last").over(Window.partitionBy(*rule).orderBy("month")).alias("carried"))
    joined = within.join(carried, [*rule, "month"]).withColumn("before", F.coalesce("before", "carried"))
    change = F.when(F.col("passed"), "recovered").otherwise("regressed")
    return joined.filter("before.passed <> passed").select(
        *rule, "object_key", "checked_at", F.col("before.checked_at").alias("previous_checked_at"), change.alias("change"))


# ---- shipped rule suites -------------------------------------------------------------------


SALES_RULES = os.path.join(os.path.dirname(__file__), "sales_rules.json")


def sales_rules(min_rows: int | None = None) -> list[Rule]:
    """The seven rules of the cleaned sales table, from ``SALES_RULES``; ``min_rows`` overrides the volume minimum there."""
    rules = read_rules(SALES_RULES)
    return rules if min_rows is None else [replace(r, min_rows=min_rows) if r.type == "volume" else r for r in rules]


def city_metrics_rules(min_rows: int = 30000) -> list[Rule]:
    return [
        Rule("not_empty", "volume", min_rows=min_rows),
        Rule("keys_complete", "completeness", ("code_commune", "year", "nom_commune", "code_departement")),
        Rule("pk_unique", "uniqueness", ("code_commune", "year"), severity="critical"),
        Rule("code_commune_format", "regex", ("code_commune",), pattern=CODE_PATTERN),
        Rule("prix_m2_plausible", "range", ("prix_m2_median",), min=100, max=100000),
        Rule("type_commune_known", "set", ("type_commune",), severity="warning", allowed=tuple(SIZE_CLASSES),
             ignore_nulls=True),
        Rule("affordability_class_known", "set", ("affordability_class",), severity="warning",
             allowed=tuple(AFFORDABILITY_CLASSES), ignore_nulls=True),
        Rule("population_plausible", "range", ("population",), severity="warning", min=1, max=2500000,
             ignore_nulls=True),
    ]


def demographics_rules(min_rows: int = 30000) -> list[Rule]:
    return [
        Rule("not_empty", "volume", min_rows=min_rows),
        Rule("keys_complete", "completeness", ("code_commune", "year", "population_total")),
        Rule("pk_unique", "uniqueness", ("code_commune", "year"), severity="critical"),
        Rule("pct_moins25_range", "range", ("pct_moins25",), min=0, max=100),
        Rule("pct_25_64_range", "range", ("pct_25_64",), min=0, max=100),
        Rule("pct_65plus_range", "range", ("pct_65plus",), min=0, max=100),
        Rule("part_femmes_sane", "range", ("part_femmes",), severity="warning", min=20, max=80, threshold=1.0),
    ]


def transport_rules(min_rows: int = 2000) -> list[Rule]:
    return [
        Rule("not_empty", "volume", min_rows=min_rows),
        Rule("keys_complete", "completeness", ("code_commune",)),
        Rule("pk_unique", "uniqueness", ("code_commune",), severity="critical"),
        Rule("code_commune_format", "regex", ("code_commune",), pattern=CODE_PATTERN),
        Rule("desserte_class_known", "set", ("desserte_class",), severity="warning",
             allowed=("Hub majeur", "Bien desservie", "Desservie", "Non desservie"), ignore_nulls=True),
        Rule("distance_gare_in_range", "range", ("distance_gare_km",), severity="warning", min=0, max=150,
             ignore_nulls=True),
    ]


def equipment_rules(min_rows: int = 30000) -> list[Rule]:
    return [
        Rule("not_empty", "volume", min_rows=min_rows),
        Rule("keys_complete", "completeness", ("code_commune", "year")),
        Rule("pk_unique", "uniqueness", ("code_commune",), severity="critical"),
        Rule("code_commune_format", "regex", ("code_commune",), pattern=CODE_PATTERN),
        Rule("niveau_equipement_known", "set", ("niveau_equipement",), severity="warning", allowed=tuple(EQUIPMENT_LEVELS),
             ignore_nulls=True),
        Rule("nb_total_non_negative", "range", ("nb_total",), min=0),
    ]
