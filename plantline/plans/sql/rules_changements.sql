-- Changeovers breaking a changeover rule, one row per (row, rule).
SELECT _id AS source_row_id, 'QB004' AS rule_code, 'CRITICAL' AS severity FROM raw_excel_changements WHERE date_fin < date_debut
UNION ALL SELECT _id, 'QA013', 'WARNING' FROM raw_excel_changements WHERE machine IS NULL OR trim(machine, ' ') = ''
UNION ALL SELECT _id, 'QC009', 'WARNING' FROM raw_excel_changements WHERE duree_min > 480
