{{audit_lines}}
, ev AS (
    SELECT *, SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation') AS is_pos, STAGE4_PRICE_FLAG = 1 AS is_pred
    FROM audit WHERE PRICE_SIGNAL_ELIGIBLE AND (IS_ANOMALY_INJECTED = 0 OR SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation'))
), c AS (
    SELECT count(*) FILTER (WHERE is_pos AND is_pred) AS tp, count(*) FILTER (WHERE NOT is_pos AND is_pred) AS fp,
           count(*) FILTER (WHERE is_pos AND NOT is_pred) AS fn, count(*) FILTER (WHERE NOT is_pos AND NOT is_pred) AS tn,
           count(*) FILTER (WHERE STAGE4_PRICE_TIER = 'elevated') AS elevated_count,
           count(*) FILTER (WHERE STAGE4_PRICE_TIER = 'extreme') AS extreme_count,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'extreme_payment_deviation') AS ne,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'extreme_payment_deviation' AND is_pred) AS fe,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'moderate_payment_deviation') AS nm,
           count(*) FILTER (WHERE SCENARIO_TYPE = 'moderate_payment_deviation' AND is_pred) AS fm
    FROM ev
), r AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rc FROM c
)
SELECT p AS precision, rc AS recall, CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0.0 END AS f1,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS clean_fpr,
       elevated_count, extreme_count,
       CASE WHEN ne > 0 THEN fe / ne ELSE 0.0 END AS extreme_recall,
       CASE WHEN nm > 0 THEN fm / nm ELSE 0.0 END AS moderate_recall
FROM r
