-- Per stored quality report: failures, warnings and verdict.
-- needs:
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_key) AS rn FROM quality_reports) WHERE rn = 1)
SELECT object_key, CASE WHEN dataset = 'dvf' THEN 'dvf_silver' ELSE dataset END AS dataset, checked_at, total_rows,
       CAST(len(checks) AS INTEGER) AS n_checks,
       CAST(len(list_filter(checks, lambda c: NOT c.passed AND c.severity = 'critical')) AS INTEGER) AS critical_failures,
       CAST(len(list_filter(checks, lambda c: NOT c.passed AND c.severity = 'warning')) AS INTEGER) AS warnings,
       len(list_filter(checks, lambda c: NOT c.passed AND c.severity = 'critical')) = 0 AS passed
FROM r
