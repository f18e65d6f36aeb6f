-- Work-order snapshots breaking a realisation rule, one row per (row, rule), run time 2026-09-01.
SELECT _id AS source_row_id, 'QA001' AS rule_code, 'CRITICAL' AS severity FROM raw_excel_realisations WHERE code_of IS NULL OR trim(code_of, ' ') = ''
UNION ALL SELECT _id, 'QA002', 'CRITICAL' FROM raw_excel_realisations WHERE date_debut IS NULL
UNION ALL SELECT _id, 'QA003', 'CRITICAL' FROM raw_excel_realisations WHERE qte_prevue < 0
UNION ALL SELECT _id, 'QA004', 'CRITICAL' FROM raw_excel_realisations WHERE qte_produite < 0
UNION ALL SELECT _id, 'QB001', 'CRITICAL' FROM raw_excel_realisations WHERE date_fin < date_debut
UNION ALL SELECT _id, 'QB003', 'WARNING' FROM raw_excel_realisations
  WHERE date_debut < TIMESTAMP '2020-01-01 00:00:00' OR date_debut > TIMESTAMP '2026-09-02 00:00:00'
UNION ALL SELECT _id, 'QC001', 'WARNING' FROM raw_excel_realisations
  WHERE qte_prevue > 0 AND CAST(qte_produite AS BIGINT) > 3 * CAST(qte_prevue AS BIGINT)
UNION ALL SELECT _id, 'QC002', 'CRITICAL' FROM raw_excel_realisations WHERE qte_rebut > qte_produite
UNION ALL SELECT _id, 'QD001', 'CRITICAL' FROM raw_excel_realisations WHERE atelier IS NULL OR trim(atelier, ' ') = ''
UNION ALL SELECT _id, 'QD002', 'CRITICAL' FROM raw_excel_realisations WHERE machine IS NULL OR trim(machine, ' ') = ''
UNION ALL SELECT _id, 'QD003', 'WARNING' FROM raw_excel_realisations WHERE produit IS NULL OR trim(produit, ' ') = ''
