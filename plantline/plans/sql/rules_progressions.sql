-- Progress reports breaking a progress rule, one row per (row, rule).
SELECT _id AS source_row_id, 'QA011' AS rule_code, 'CRITICAL' AS severity FROM raw_excel_progressions WHERE code_of IS NULL OR trim(code_of, ' ') = ''
UNION ALL SELECT _id, 'QA012', 'WARNING' FROM raw_excel_progressions WHERE qte_produite < 0
UNION ALL SELECT _id, 'QC008', 'WARNING' FROM raw_excel_progressions WHERE cumul_rebut > cumul_prod
