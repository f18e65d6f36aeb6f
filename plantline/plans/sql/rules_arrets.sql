-- Stoppages breaking a stoppage rule, one row per (row, rule).
SELECT _id AS source_row_id, 'QA005' AS rule_code, 'CRITICAL' AS severity FROM raw_excel_arrets WHERE code_of IS NULL OR trim(code_of, ' ') = ''
UNION ALL SELECT _id, 'QA006', 'WARNING' FROM raw_excel_arrets WHERE duree_min < 0
UNION ALL SELECT _id, 'QB002', 'CRITICAL' FROM raw_excel_arrets WHERE date_fin < date_debut
UNION ALL SELECT _id, 'QB005', 'WARNING' FROM raw_excel_arrets WHERE date_debut IS NULL
UNION ALL SELECT _id, 'QC007', 'WARNING' FROM raw_excel_arrets WHERE duree_min > 1440
UNION ALL SELECT _id, 'QD004', 'WARNING' FROM raw_excel_arrets WHERE motif IS NULL OR trim(motif, ' ') = ''
UNION ALL SELECT _id, 'QD006', 'WARNING' FROM raw_excel_arrets WHERE type_arret IS NULL OR trim(type_arret, ' ') = ''
