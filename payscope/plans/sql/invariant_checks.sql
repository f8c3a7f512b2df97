SELECT 'unique_line_id' AS rule, count(*) - count(DISTINCT CLAIM_LINE_ID) AS violations FROM scored_lines
UNION ALL SELECT 'known_scenario', count(*) FILTER (WHERE SCENARIO_TYPE NOT IN ('clean', 'extreme_payment_deviation', 'moderate_payment_deviation', 'duplicate_like_billing')) FROM scored_lines
UNION ALL SELECT 'zero_payment_in_price_scenario', count(*) FILTER (WHERE ORIGINAL_PMT_AMT <= 0 AND SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation')) FROM scored_lines
UNION ALL SELECT 'multi_scenario_source', count(*) FROM (SELECT SOURCE_CLAIM_LINE_ID FROM scored_lines WHERE SCENARIO_TYPE <> 'clean' GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'claim_in_two_partitions', count(*) FROM (SELECT CLM_ID FROM scored_lines WHERE MODEL_PARTITION IN ('train', 'holdout') GROUP BY 1 HAVING count(DISTINCT MODEL_PARTITION) > 1)
UNION ALL SELECT 'synthetic_without_source', count(*) FROM scored_lines s WHERE SYNTHETIC_RECORD_CREATED = 1 AND NOT EXISTS (SELECT 1 FROM scored_lines t WHERE t.CLAIM_LINE_ID = s.SOURCE_CLAIM_LINE_ID)
UNION ALL SELECT 'negative_expected', count(*) FILTER (WHERE EXPECTED_PMT_FINAL < 0) FROM scored_lines
UNION ALL SELECT 'known_partition', count(*) FILTER (WHERE MODEL_PARTITION IS NOT NULL AND MODEL_PARTITION NOT IN ('train', 'holdout', 'unassigned')) FROM scored_lines
