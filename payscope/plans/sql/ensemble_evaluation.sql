{{audit_lines}}
, c AS (
    SELECT count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 0 AND STAGE6_ENSEMBLE_RISK_SCORE IS NOT NULL) AS nc,
           count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 0 AND STAGE6_ENSEMBLE_RISK_SCORE IS NOT NULL AND STAGE6_AUDIT_FLAG = 1) AS fp,
           count(*) FILTER (WHERE IS_STAGE6_PRICE_SCENARIO = 1 AND STAGE6_AUDIT_FLAG = 1) AS tp,
           count(*) FILTER (WHERE IS_STAGE6_PRICE_SCENARIO = 1 AND STAGE6_AUDIT_FLAG <> 1) AS fn,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'extreme_payment_deviation') AS ne,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'extreme_payment_deviation' AND STAGE6_AUDIT_FLAG = 1) AS fe,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'moderate_payment_deviation') AS nm,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'moderate_payment_deviation' AND STAGE6_AUDIT_FLAG = 1) AS fm,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'duplicate_like_billing') AS nd,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'duplicate_like_billing' AND STAGE6_AUDIT_FLAG = 1) AS fd,
           count(*) FILTER (WHERE IS_STAGE6_INJECTED_SCENARIO = 1) AS na,
           count(*) FILTER (WHERE IS_STAGE6_INJECTED_SCENARIO = 1 AND STAGE6_AUDIT_FLAG = 1) AS fa
    FROM audit
), r AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rc FROM c
)
SELECT CASE WHEN nc > 0 THEN fp / nc ELSE 0.0 END AS clean_fpr, p AS precision, rc AS recall,
       CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0.0 END AS f1,
       CASE WHEN ne > 0 THEN fe / ne ELSE 0.0 END AS extreme_recall,
       CASE WHEN nm > 0 THEN fm / nm ELSE 0.0 END AS moderate_recall,
       CASE WHEN nd > 0 THEN fd / nd ELSE 0.0 END AS duplicate_recall,
       CASE WHEN na > 0 THEN fa / na ELSE 0.0 END AS overall_recall
FROM r
