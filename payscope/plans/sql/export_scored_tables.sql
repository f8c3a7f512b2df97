SELECT CLAIM_LINE_ID, strftime(WORKING_FROM_DT, '%Y-%m-%d %H:%M:%S') AS WORKING_FROM_DT, WORKING_PMT_AMT FROM scored_lines
