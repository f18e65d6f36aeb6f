-- Scrap entries breaking a scrap rule, one row per (row, rule).
SELECT _id AS source_row_id, 'QA007' AS rule_code, 'CRITICAL' AS severity FROM raw_excel_rebuts WHERE code_of IS NULL OR trim(code_of, ' ') = ''
UNION ALL SELECT _id, 'QA008', 'CRITICAL' FROM raw_excel_rebuts WHERE quantite <= 0
UNION ALL SELECT _id, 'QD005', 'WARNING' FROM raw_excel_rebuts WHERE motif IS NULL OR trim(motif, ' ') = ''
UNION ALL SELECT _id, 'QD007', 'INFO' FROM raw_excel_rebuts WHERE composant_cible IS NULL OR trim(composant_cible, ' ') = ''
