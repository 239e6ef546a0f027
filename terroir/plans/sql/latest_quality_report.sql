-- Checks of each dataset's most recent stored report (older sales key folded into the new one).
-- needs:
WITH r AS (
    SELECT * REPLACE (CASE WHEN dataset = 'dvf' THEN 'dvf_silver' ELSE dataset END AS dataset)
    FROM (SELECT *, row_number() OVER (PARTITION BY object_key) AS rn FROM quality_reports) WHERE rn = 1
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY checked_at DESC, object_key DESC) AS k FROM r)
    WHERE k = 1
)
SELECT dataset, checked_at, c.name, c.type, c.severity, c.passed, c.observed, c.threshold, c.detail,
       CASE WHEN c.passed THEN 'PASS' WHEN c.severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status
FROM (SELECT dataset, checked_at, unnest(checks) AS c FROM latest)
