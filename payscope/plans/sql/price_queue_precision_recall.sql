{{audit_lines}}
, ev AS (
    SELECT *, SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation') AS lab,
           row_number() OVER (ORDER BY STAGE4_PRICE_RISK_SCORE DESC NULLS LAST, CLAIM_LINE_ID) AS rk,
           count(*) OVER () AS n
    FROM audit WHERE PRICE_SIGNAL_ELIGIBLE AND (IS_ANOMALY_INJECTED = 0 OR SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation'))
), cuts AS (SELECT * FROM (VALUES (0.05), (0.10)) t(cutoff)),
q AS (
    SELECT cutoff, CAST(floor((SELECT count(*) FROM ev) * cutoff) AS BIGINT) AS k FROM cuts
)
SELECT q.cutoff, q.k AS queue_size,
       count(*) FILTER (WHERE ev.rk <= q.k AND ev.lab) AS scenarios_captured,
       count(*) FILTER (WHERE ev.rk <= q.k AND ev.IS_ANOMALY_INJECTED = 0) AS clean_included,
       CASE WHEN q.k > 0 THEN count(*) FILTER (WHERE ev.rk <= q.k AND ev.lab) / q.k ELSE 0.0 END AS precision,
       CASE WHEN count(*) FILTER (WHERE ev.lab) > 0
            THEN count(*) FILTER (WHERE ev.rk <= q.k AND ev.lab) / count(*) FILTER (WHERE ev.lab) ELSE 0.0 END AS recall
FROM q LEFT JOIN ev ON true
GROUP BY q.cutoff, q.k
