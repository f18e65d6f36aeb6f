-- OEE readings breaking a rate rule (thresholds 80, 100, 95), one row per (row, rule).
SELECT _id AS source_row_id, 'QC003' AS rule_code, 'CRITICAL' AS severity FROM raw_excel_cadences WHERE trs_pct > 150
UNION ALL SELECT _id, 'QC003B', 'CRITICAL' FROM raw_excel_cadences WHERE trs_pct < 0
UNION ALL SELECT _id, 'QC003C', 'INFO' FROM raw_excel_cadences WHERE trs_pct >= 0 AND trs_pct < 80
UNION ALL SELECT _id, 'QC003D', 'INFO' FROM raw_excel_cadences WHERE trs_pct > 100 AND trs_pct <= 150
UNION ALL SELECT _id, 'QC004', 'CRITICAL' FROM raw_excel_cadences WHERE disponibilite_pct > 150
UNION ALL SELECT _id, 'QC004B', 'INFO' FROM raw_excel_cadences WHERE disponibilite_pct < 80
UNION ALL SELECT _id, 'QC005', 'CRITICAL' FROM raw_excel_cadences WHERE performance_pct > 150
UNION ALL SELECT _id, 'QC005B', 'INFO' FROM raw_excel_cadences WHERE performance_pct < 80
UNION ALL SELECT _id, 'QC006', 'CRITICAL' FROM raw_excel_cadences WHERE qualite_pct > 150
UNION ALL SELECT _id, 'QC006B', 'INFO' FROM raw_excel_cadences WHERE qualite_pct < 95
UNION ALL SELECT _id, 'QA009', 'CRITICAL' FROM raw_excel_cadences WHERE code_of IS NULL OR trim(code_of, ' ') = ''
UNION ALL SELECT _id, 'QA010', 'WARNING' FROM raw_excel_cadences WHERE qte_produite < 0
