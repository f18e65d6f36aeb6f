"""Reference SQL statements of the gold and report jobs, for cross-checking.

Each constant is one standalone SQL query over the bronze tables registered
as views under their own names, written for DuckDB, stating the same result
as the matching Spark job at run time 2026-09-01 with the default
thresholds.  The tests run both and compare.  Half-up rounding is done in
integer arithmetic because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def _sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


RULES_REALISATIONS = _sql("rules_realisations")
RULES_ARRETS = _sql("rules_arrets")
RULES_REBUTS = _sql("rules_rebuts")
RULES_CADENCES = _sql("rules_cadences")
RULES_PROGRESSIONS = _sql("rules_progressions")
RULES_CHANGEMENTS = _sql("rules_changements")

# Rows of each table that break no CRITICAL or WARNING rule, as CTEs.
VALIDATED_CTES = """
valid_real AS (
  SELECT * FROM raw_excel_realisations
  WHERE NOT (
    coalesce(code_of IS NULL OR trim(code_of, ' ') = '', false)
    OR date_debut IS NULL
    OR coalesce(qte_prevue < 0, false) OR coalesce(qte_produite < 0, false)
    OR coalesce(date_fin < date_debut, false)
    OR coalesce(date_debut < TIMESTAMP '2020-01-01 00:00:00' OR date_debut > TIMESTAMP '2026-09-02 00:00:00', false)
    OR coalesce(qte_prevue > 0 AND CAST(qte_produite AS BIGINT) > 3 * CAST(qte_prevue AS BIGINT), false)
    OR coalesce(qte_rebut > qte_produite, false)
    OR coalesce(atelier IS NULL OR trim(atelier, ' ') = '', false)
    OR coalesce(machine IS NULL OR trim(machine, ' ') = '', false)
    OR coalesce(produit IS NULL OR trim(produit, ' ') = '', false))
),
valid_arr AS (
  SELECT * FROM raw_excel_arrets
  WHERE NOT (
    coalesce(code_of IS NULL OR trim(code_of, ' ') = '', false)
    OR coalesce(duree_min < 0, false) OR coalesce(date_fin < date_debut, false)
    OR date_debut IS NULL OR coalesce(duree_min > 1440, false)
    OR coalesce(motif IS NULL OR trim(motif, ' ') = '', false)
    OR coalesce(type_arret IS NULL OR trim(type_arret, ' ') = '', false))
),
valid_reb AS (
  SELECT * FROM raw_excel_rebuts
  WHERE NOT (
    coalesce(code_of IS NULL OR trim(code_of, ' ') = '', false)
    OR coalesce(quantite <= 0, false)
    OR coalesce(motif IS NULL OR trim(motif, ' ') = '', false))
),
valid_cad AS (
  SELECT * FROM raw_excel_cadences
  WHERE NOT (
    coalesce(trs_pct > 150, false) OR coalesce(trs_pct < 0, false)
    OR coalesce(disponibilite_pct > 150, false) OR coalesce(performance_pct > 150, false)
    OR coalesce(qualite_pct > 150, false)
    OR coalesce(code_of IS NULL OR trim(code_of, ' ') = '', false)
    OR coalesce(qte_produite < 0, false))
)"""

STAGING_CTES = (
    VALIDATED_CTES
    + """,
stg_real AS (
  SELECT _id AS source_id, trim(code_of, ' ') AS code_of, trim(atelier, ' ') AS atelier,
         trim(machine, ' ') AS machine, trim(produit, ' ') AS produit, date_debut, date_fin,
         qte_prevue, qte_produite, qte_rebut, trim(statut, ' ') AS statut,
         CAST(100.00 AS DECIMAL(5,2)) AS quality_score, TIMESTAMP '2026-09-01 00:00:00' AS validated_at
  FROM valid_real
  QUALIFY row_number() OVER (PARTITION BY trim(code_of, ' ')
                             ORDER BY date_fin DESC NULLS LAST, qte_produite DESC NULLS FIRST, _id DESC) = 1
),
stg_arr AS (
  SELECT _id AS source_id, trim(code_of, ' ') AS code_of, trim(machine, ' ') AS machine,
         trim(motif, ' ') AS motif, trim(type_arret, ' ') AS type_arret, date_debut, date_fin, duree_min,
         TIMESTAMP '2026-09-01 00:00:00' AS validated_at
  FROM valid_arr
),
stg_reb AS (
  SELECT _id AS source_id, trim(code_of, ' ') AS code_of, trim(motif, ' ') AS motif,
         trim(composant_cible, ' ') AS composant_cible, quantite, date_saisie,
         TIMESTAMP '2026-09-01 00:00:00' AS date_validation
  FROM valid_reb
),
stg_cad AS (
  SELECT _id AS source_id, trim(code_of, ' ') AS code_of, qte_produite, trs_pct, disponibilite_pct,
         performance_pct, qualite_pct, TIMESTAMP '2026-09-01 00:00:00' AS validated_at
  FROM valid_cad
),
latest_cad AS (
  SELECT * FROM stg_cad
  QUALIFY row_number() OVER (PARTITION BY code_of ORDER BY validated_at DESC, source_id DESC) = 1
),
ipc AS (
  SELECT r.code_of, r.atelier, r.machine, r.produit,
         CASE WHEN regexp_matches(r.produit, '\\[([^\\]]+)\\]')
              THEN trim(regexp_extract(r.produit, '\\[([^\\]]+)\\]', 1), ' ') END AS produit_code,
         r.date_debut, r.date_fin, r.qte_prevue, r.qte_produite, r.qte_rebut, r.statut,
         c.trs_pct, c.disponibilite_pct, c.performance_pct, c.qualite_pct
  FROM stg_real r LEFT JOIN latest_cad c ON c.code_of = r.code_of
),
dim_m AS (
  SELECT md5(coalesce(CAST(machine AS VARCHAR), '')) AS machine_key, machine, max(atelier) AS atelier,
         CAST(NULL AS VARCHAR) AS ligne, CAST(NULL AS DECIMAL(18,4)) AS capacite
  FROM (SELECT machine, atelier FROM stg_real WHERE machine IS NOT NULL AND trim(machine, ' ') <> ''
        UNION ALL
        SELECT machine, CAST(NULL AS VARCHAR) FROM stg_arr WHERE machine IS NOT NULL AND trim(machine, ' ') <> '')
  GROUP BY machine
),
dim_p AS (
  SELECT md5(coalesce(code, '')) AS produit_key, code, libelle,
         CAST(NULL AS VARCHAR) AS famille, CAST(NULL AS VARCHAR) AS gamme
  FROM (SELECT CASE WHEN regexp_matches(produit, '\\[([^\\]]+)\\]')
                    THEN trim(regexp_extract(produit, '\\[([^\\]]+)\\]', 1), ' ') END AS code,
               trim(regexp_replace(produit, '^\\[[^\\]]+\\]\\s*-\\s*', ''), ' ') AS libelle
        FROM (SELECT DISTINCT produit FROM stg_real WHERE produit IS NOT NULL AND trim(produit, ' ') <> ''))
  WHERE code IS NOT NULL
),
dim_r AS (
  SELECT md5(type_arret || '||' || motif) AS motif_key, type_arret, motif,
         lower(type_arret) LIKE '%planifi%' OR lower(type_arret) LIKE '%maintenance preventive%'
           OR lower(type_arret) LIKE '%changement%' AS est_planifie
  FROM (SELECT DISTINCT coalesce(type_arret, 'NON_RENSEIGNE') AS type_arret,
                        coalesce(motif, 'NON_RENSEIGNE') AS motif FROM stg_arr)
),
bounds AS (
  SELECT min(date_debut) AS lo, max(coalesce(date_fin, date_debut)) AS hi
  FROM (SELECT date_debut, date_fin FROM stg_real UNION ALL SELECT date_debut, date_fin FROM stg_arr)
),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM bounds, range(CAST(CAST(lo AS DATE) - INTERVAL 7 DAY AS TIMESTAMP),
                     CAST(CAST(hi AS DATE) + INTERVAL 8 DAY AS TIMESTAMP), INTERVAL 1 DAY) t(d)
  WHERE lo IS NOT NULL AND hi IS NOT NULL
),
dim_t AS (
  SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS temps_key, day AS date,
         CAST(isoyear(day) AS INTEGER) AS annee, CAST(month(day) AS INTEGER) AS mois,
         rpad(monthname(day), 9, ' ') AS nom_mois, CAST(weekofyear(day) AS INTEGER) AS semaine,
         CAST(isodow(day) AS INTEGER) AS jour_semaine_num, rpad(dayname(day), 9, ' ') AS jour_semaine_nom,
         isodow(day) IN (6, 7) AS est_weekend
  FROM days
),
fact_p AS (
  SELECT md5(coalesce(i.code_of, '')) AS production_key, i.code_of, m.machine_key, p.produit_key, t.temps_key,
         i.date_debut, i.date_fin, i.qte_prevue, i.qte_produite, i.qte_rebut, i.statut,
         i.trs_pct, i.disponibilite_pct, i.performance_pct, i.qualite_pct
  FROM ipc i
  LEFT JOIN dim_m m ON m.machine = i.machine
  LEFT JOIN dim_p p ON p.code = i.produit_code
  LEFT JOIN dim_t t ON t.date = CAST(i.date_debut AS DATE)
),
stops AS (
  SELECT code_of, count(*) AS nb_arrets, CAST(sum(duree_min) AS DECIMAL(20,2)) AS duree_arrets_totale_min,
         count(*) FILTER (WHERE duree_min > 60) AS nb_arrets_longs
  FROM stg_arr GROUP BY code_of
),
scrap AS (
  SELECT code_of, count(*) AS nb_lignes_rebut, CAST(sum(quantite) AS BIGINT) AS qte_rebut_declaree
  FROM stg_reb GROUP BY code_of
)"""
)

STG_REALISATIONS = f"WITH {STAGING_CTES} SELECT * FROM stg_real"
STG_ARRETS = f"WITH {STAGING_CTES} SELECT * FROM stg_arr"
STG_REBUTS = f"WITH {STAGING_CTES} SELECT * FROM stg_reb"
STG_CADENCES = f"WITH {STAGING_CTES} SELECT * FROM stg_cad"
LATEST_CADENCE = f"WITH {STAGING_CTES} SELECT * FROM latest_cad"
INT_PRODUCTION_CADENCE = f"WITH {STAGING_CTES} SELECT * FROM ipc"
DIM_MACHINE = f"WITH {STAGING_CTES} SELECT * FROM dim_m"
DIM_PRODUIT = f"WITH {STAGING_CTES} SELECT * FROM dim_p"
DIM_MOTIF_ARRET = f"WITH {STAGING_CTES} SELECT * FROM dim_r"
DIM_TEMPS = f"WITH {STAGING_CTES} SELECT * FROM dim_t"
STOPPAGE_ROLLUP = f"WITH {STAGING_CTES} SELECT * FROM stops"
SCRAP_ROLLUP = f"WITH {STAGING_CTES} SELECT * FROM scrap"
FACT_PRODUCTION = f"WITH {STAGING_CTES} SELECT * FROM fact_p"

FACT_ARRETS = f"""WITH {STAGING_CTES}
SELECT md5(CAST(a.source_id AS VARCHAR)) AS arret_key, a.code_of, m.machine_key, r.motif_key, t.temps_key,
       a.date_debut, a.date_fin, a.duree_min
FROM stg_arr a
LEFT JOIN dim_m m ON m.machine = a.machine
LEFT JOIN dim_r r ON r.type_arret = coalesce(a.type_arret, 'NON_RENSEIGNE')
                 AND r.motif = coalesce(a.motif, 'NON_RENSEIGNE')
LEFT JOIN dim_t t ON t.date = CAST(a.date_debut AS DATE)"""

FACT_REBUTS = f"""WITH {STAGING_CTES}
SELECT md5(CAST(s.source_id AS VARCHAR)) AS rebut_key, s.code_of, m.machine_key, p.produit_key,
       s.composant_cible, s.motif, t.temps_key, s.quantite, s.date_saisie
FROM stg_reb s
LEFT JOIN ipc i ON i.code_of = s.code_of
LEFT JOIN dim_m m ON m.machine = i.machine
LEFT JOIN dim_p p ON p.code = i.produit_code
LEFT JOIN dim_t t ON t.date = CAST(s.date_saisie AS DATE)"""

PRODUCTION_FEATURES = f"""WITH {STAGING_CTES}
SELECT f.production_key, f.code_of, m.machine, m.atelier, p.libelle AS produit, f.date_debut, f.date_fin,
       date_diff('microsecond', f.date_debut, f.date_fin) / 60000000.0 AS duree_of_min,
       f.qte_prevue, f.qte_produite, f.qte_rebut, f.trs_pct, f.disponibilite_pct, f.performance_pct, f.qualite_pct,
       coalesce(s.nb_arrets, 0) AS nb_arrets,
       coalesce(s.duree_arrets_totale_min, CAST(0 AS DECIMAL(20,2))) AS duree_arrets_totale_min,
       coalesce(s.nb_arrets_longs, 0) AS nb_arrets_longs,
       coalesce(c.nb_lignes_rebut, 0) AS nb_lignes_rebut,
       coalesce(c.qte_rebut_declaree, 0) AS qte_rebut_declaree,
       CAST(CASE WHEN f.qte_produite > 0 THEN
         CAST(sign(f.qte_rebut) * ((abs(CAST(f.qte_rebut AS HUGEINT)) * 20000 + f.qte_produite)
              // (2 * CAST(f.qte_produite AS HUGEINT))) AS DECIMAL(20,0)) / 100 END AS DECIMAL(18,2)) AS taux_rebut_pct
FROM fact_p f
LEFT JOIN dim_m m ON m.machine_key = f.machine_key
LEFT JOIN dim_p p ON p.produit_key = f.produit_key
LEFT JOIN stops s ON s.code_of = f.code_of
LEFT JOIN scrap c ON c.code_of = f.code_of"""

QUALITY_RUN_STATS = """
WITH classes AS (
  SELECT 'raw_excel_realisations' AS source_table, r._id,
         max(CASE WHEN v.severity = 'CRITICAL' THEN 3 WHEN v.severity = 'WARNING' THEN 2 ELSE 1 END) AS sev
  FROM raw_excel_realisations r LEFT JOIN ({RULES_REALISATIONS}) v ON v.source_row_id = r._id GROUP BY r._id
  UNION ALL
  SELECT 'raw_excel_arrets', r._id, max(CASE WHEN v.severity = 'CRITICAL' THEN 3 WHEN v.severity = 'WARNING' THEN 2 ELSE 1 END)
  FROM raw_excel_arrets r LEFT JOIN ({RULES_ARRETS}) v ON v.source_row_id = r._id GROUP BY r._id
  UNION ALL
  SELECT 'raw_excel_rebuts', r._id, max(CASE WHEN v.severity = 'CRITICAL' THEN 3 WHEN v.severity = 'WARNING' THEN 2 ELSE 1 END)
  FROM raw_excel_rebuts r LEFT JOIN ({RULES_REBUTS}) v ON v.source_row_id = r._id GROUP BY r._id
  UNION ALL
  SELECT 'raw_excel_cadences', r._id, max(CASE WHEN v.severity = 'CRITICAL' THEN 3 WHEN v.severity = 'WARNING' THEN 2 ELSE 1 END)
  FROM raw_excel_cadences r LEFT JOIN ({RULES_CADENCES}) v ON v.source_row_id = r._id GROUP BY r._id
  UNION ALL
  SELECT 'raw_excel_progressions', r._id, max(CASE WHEN v.severity = 'CRITICAL' THEN 3 WHEN v.severity = 'WARNING' THEN 2 ELSE 1 END)
  FROM raw_excel_progressions r LEFT JOIN ({RULES_PROGRESSIONS}) v ON v.source_row_id = r._id GROUP BY r._id
  UNION ALL
  SELECT 'raw_excel_changements', r._id, max(CASE WHEN v.severity = 'CRITICAL' THEN 3 WHEN v.severity = 'WARNING' THEN 2 ELSE 1 END)
  FROM raw_excel_changements r LEFT JOIN ({RULES_CHANGEMENTS}) v ON v.source_row_id = r._id GROUP BY r._id
),
agg AS (
  SELECT source_table, count(*) AS rows_checked, count(*) FILTER (WHERE sev = 1) AS rows_valid,
         count(*) FILTER (WHERE sev = 2) AS rows_warning, count(*) FILTER (WHERE sev = 3) AS rows_critical
  FROM classes GROUP BY source_table
)
SELECT source_table, rows_checked, rows_valid, rows_warning, rows_critical,
       rows_warning + rows_critical AS rows_quarantined,
       CAST(CAST((rows_valid * 20000 + rows_checked) // (2 * rows_checked) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2))
         AS quality_rate_pct
FROM agg
""".format(
    RULES_REALISATIONS=RULES_REALISATIONS,
    RULES_ARRETS=RULES_ARRETS,
    RULES_REBUTS=RULES_REBUTS,
    RULES_CADENCES=RULES_CADENCES,
    RULES_PROGRESSIONS=RULES_PROGRESSIONS,
    RULES_CHANGEMENTS=RULES_CHANGEMENTS,
)

DURATION_MINUTES = """
SELECT _id, date_diff('microsecond', date_debut, date_fin) / 60000000.0 AS duree_min FROM raw_excel_realisations
"""

SCRAP_RATE = """
SELECT _id,
       CAST(CASE WHEN qte_produite > 0 THEN
         CAST(sign(qte_rebut) * ((abs(CAST(qte_rebut AS HUGEINT)) * 20000 + qte_produite)
              // (2 * CAST(qte_produite AS HUGEINT))) AS DECIMAL(20,0)) / 100 END AS DECIMAL(18,2)) AS taux_rebut_pct
FROM raw_excel_realisations
"""

PARSE_PRODUCT = """
SELECT produit,
       CASE WHEN regexp_matches(produit, '\\[([^\\]]+)\\]')
            THEN trim(regexp_extract(produit, '\\[([^\\]]+)\\]', 1), ' ') END AS code,
       trim(regexp_replace(produit, '^\\[[^\\]]+\\]\\s*-\\s*', ''), ' ') AS libelle
FROM (SELECT DISTINCT trim(produit, ' ') AS produit FROM raw_excel_realisations
      WHERE produit IS NOT NULL AND trim(produit, ' ') <> '')
"""

SURROGATE_KEYS = """
SELECT _id, md5(CAST(_id AS VARCHAR)) AS id_key,
       md5(coalesce(type_arret, '') || '||' || coalesce(motif, '')) AS pair_key
FROM raw_excel_arrets
"""

PLANNED_STOP_TYPES = """
SELECT type_arret,
       lower(type_arret) LIKE '%planifi%' OR lower(type_arret) LIKE '%maintenance preventive%'
         OR lower(type_arret) LIKE '%changement%' AS est_planifie
FROM (SELECT DISTINCT coalesce(trim(type_arret, ' '), 'NON_RENSEIGNE') AS type_arret FROM raw_excel_arrets)
"""

CALENDAR_DAYS = """
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS temps_key, day AS date,
       CAST(isoyear(day) AS INTEGER) AS annee, CAST(month(day) AS INTEGER) AS mois,
       rpad(monthname(day), 9, ' ') AS nom_mois, CAST(weekofyear(day) AS INTEGER) AS semaine,
       CAST(isodow(day) AS INTEGER) AS jour_semaine_num, rpad(dayname(day), 9, ' ') AS jour_semaine_nom,
       isodow(day) IN (6, 7) AS est_weekend
FROM (SELECT DISTINCT CAST(date_debut AS DATE) AS day FROM raw_excel_realisations WHERE date_debut IS NOT NULL
      UNION SELECT DISTINCT CAST(date_debut AS DATE) FROM raw_excel_arrets WHERE date_debut IS NOT NULL)
"""

OVERLAPPING_EXPORT_ROWS = """
SELECT 'raw_excel_arrets' AS source_table, min(_id) AS first_id, count(*) AS copies,
       count(DISTINCT _source_file) AS files, count(*) - 1 AS excess
FROM raw_excel_arrets
GROUP BY code_of, produit, atelier, machine, date_debut, date_fin, duree_min, type_arret, motif
HAVING count(*) >= 2
UNION ALL
SELECT 'raw_excel_rebuts', min(_id), count(*), count(DISTINCT _source_file), count(*) - 1
FROM raw_excel_rebuts
GROUP BY code_of, produit, atelier, machine, date_saisie, quantite, motif, composant_cible
HAVING count(*) >= 2
"""

SCRAP_BY_COMPONENT = f"""WITH {STAGING_CTES},
g AS (SELECT composant_cible, motif, count(*) AS nb_lignes, CAST(coalesce(sum(quantite), 0) AS BIGINT) AS quantite
      FROM stg_reb GROUP BY composant_cible, motif)
SELECT composant_cible, motif, nb_lignes, quantite,
       CASE WHEN (SELECT sum(quantite) FROM g) <> 0
            THEN quantite * 100.0 / (SELECT sum(quantite) FROM g) END AS share_pct
FROM g"""

OEE_BY_MACHINE_DAY = f"""WITH {STAGING_CTES}
SELECT machine, CAST(date_debut AS DATE) AS jour, count(*) AS nb_of, CAST(sum(qte_produite) AS BIGINT) AS qte_produite,
       avg(CAST(trs_pct AS DOUBLE)) AS avg_trs_pct, count(*) FILTER (WHERE trs_pct IS NULL) AS orders_without_reading
FROM ipc GROUP BY machine, CAST(date_debut AS DATE)"""

DOWNTIME_PARETO = f"""WITH {STAGING_CTES},
g AS (SELECT coalesce(type_arret, 'NON_RENSEIGNE') AS type_arret, coalesce(motif, 'NON_RENSEIGNE') AS motif,
             count(*) AS nb_arrets, CAST(coalesce(sum(duree_min), 0) AS DECIMAL(20,2)) AS total_min
      FROM stg_arr GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY total_min DESC, type_arret, motif) AS position,
             sum(total_min) OVER (ORDER BY total_min DESC, type_arret, motif
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM g)
SELECT type_arret, motif, nb_arrets, total_min,
       CASE WHEN (SELECT sum(total_min) FROM g) <> 0
            THEN CAST(total_min AS DOUBLE) * 100 / CAST((SELECT sum(total_min) FROM g) AS DOUBLE) END AS share_pct,
       CAST(position AS INTEGER) AS position,
       CASE WHEN (SELECT sum(total_min) FROM g) <> 0
            THEN CAST(cum AS DOUBLE) * 100 / CAST((SELECT sum(total_min) FROM g) AS DOUBLE) END AS cumulative_pct
FROM r"""

CHANGEOVER_SUMMARY = """
WITH valid_chg AS (
  SELECT * FROM raw_excel_changements
  WHERE NOT (coalesce(date_fin < date_debut, false)
             OR coalesce(machine IS NULL OR trim(machine, ' ') = '', false)
             OR coalesce(duree_min > 480, false))
)
SELECT trim(machine, ' ') AS machine, count(*) AS nb_changements,
       CAST(coalesce(sum(duree_min), 0) AS DECIMAL(20,2)) AS total_min,
       avg(CAST(duree_min AS DOUBLE)) AS avg_min, min(date_debut) AS first_debut, max(date_debut) AS last_debut
FROM valid_chg GROUP BY trim(machine, ' ')
"""

OEE_BY_WORKSHOP_WEEK = f"""WITH {STAGING_CTES}
SELECT m.atelier, t.annee, t.semaine, count(*) AS nb_of, CAST(sum(i.qte_produite) AS BIGINT) AS qte_produite,
       avg(CAST(i.trs_pct AS DOUBLE)) AS avg_trs_pct, avg(CAST(i.disponibilite_pct AS DOUBLE)) AS avg_disponibilite_pct,
       avg(CAST(i.performance_pct AS DOUBLE)) AS avg_performance_pct, avg(CAST(i.qualite_pct AS DOUBLE)) AS avg_qualite_pct
FROM ipc i
LEFT JOIN dim_m m ON m.machine = i.machine
LEFT JOIN dim_t t ON t.date = CAST(i.date_debut AS DATE)
GROUP BY m.atelier, t.annee, t.semaine"""

_TABLE_RULES = {
    "raw_excel_realisations": RULES_REALISATIONS,
    "raw_excel_arrets": RULES_ARRETS,
    "raw_excel_rebuts": RULES_REBUTS,
    "raw_excel_cadences": RULES_CADENCES,
    "raw_excel_progressions": RULES_PROGRESSIONS,
    "raw_excel_changements": RULES_CHANGEMENTS,
}

# Every violation of every table, labelled with its table.
ALL_HITS = " UNION ALL ".join(f"SELECT '{t}' AS source_table, * FROM ({sql})" for t, sql in _TABLE_RULES.items())
# Every row of every table.
ALL_ROWS = " UNION ALL ".join(f"SELECT '{t}' AS source_table, _id FROM {t}" for t in _TABLE_RULES)

CLASSIFY_ROWS = f"""
WITH hits AS ({ALL_HITS}), rows AS ({ALL_ROWS}),
per_row AS (
  SELECT r.source_table, r._id,
         bool_or(h.severity = 'CRITICAL') AS crit, bool_or(h.severity = 'WARNING') AS warn,
         count(DISTINCT CASE WHEN h.severity = 'INFO' THEN h.rule_code END) AS n_info
  FROM rows r LEFT JOIN hits h ON h.source_table = r.source_table AND h.source_row_id = r._id
  GROUP BY r.source_table, r._id
)
SELECT source_table, _id,
       CASE WHEN coalesce(crit, false) THEN 'CRITICAL' WHEN coalesce(warn, false) THEN 'WARNING' ELSE 'VALID' END
         AS row_class,
       CAST(n_info AS INTEGER) AS n_info,
       coalesce(crit, false) OR coalesce(warn, false) AS quarantined
FROM per_row
"""

# Rules of each table with their severity: (source_table, rule_code, severity).
RULE_LIST = """
SELECT * FROM (VALUES
  ('raw_excel_realisations', 'QA001', 'CRITICAL'), ('raw_excel_realisations', 'QA002', 'CRITICAL'),
  ('raw_excel_realisations', 'QA003', 'CRITICAL'), ('raw_excel_realisations', 'QA004', 'CRITICAL'),
  ('raw_excel_realisations', 'QB001', 'CRITICAL'), ('raw_excel_realisations', 'QB003', 'WARNING'),
  ('raw_excel_realisations', 'QC001', 'WARNING'), ('raw_excel_realisations', 'QC002', 'CRITICAL'),
  ('raw_excel_realisations', 'QD001', 'CRITICAL'), ('raw_excel_realisations', 'QD002', 'CRITICAL'),
  ('raw_excel_realisations', 'QD003', 'WARNING'),
  ('raw_excel_arrets', 'QA005', 'CRITICAL'), ('raw_excel_arrets', 'QA006', 'WARNING'),
  ('raw_excel_arrets', 'QB002', 'CRITICAL'), ('raw_excel_arrets', 'QB005', 'WARNING'),
  ('raw_excel_arrets', 'QC007', 'WARNING'), ('raw_excel_arrets', 'QD004', 'WARNING'),
  ('raw_excel_arrets', 'QD006', 'WARNING'),
  ('raw_excel_rebuts', 'QA007', 'CRITICAL'), ('raw_excel_rebuts', 'QA008', 'CRITICAL'),
  ('raw_excel_rebuts', 'QD005', 'WARNING'), ('raw_excel_rebuts', 'QD007', 'INFO'),
  ('raw_excel_cadences', 'QC003', 'CRITICAL'), ('raw_excel_cadences', 'QC003B', 'CRITICAL'),
  ('raw_excel_cadences', 'QC003C', 'INFO'), ('raw_excel_cadences', 'QC003D', 'INFO'),
  ('raw_excel_cadences', 'QC004', 'CRITICAL'), ('raw_excel_cadences', 'QC004B', 'INFO'),
  ('raw_excel_cadences', 'QC005', 'CRITICAL'), ('raw_excel_cadences', 'QC005B', 'INFO'),
  ('raw_excel_cadences', 'QC006', 'CRITICAL'), ('raw_excel_cadences', 'QC006B', 'INFO'),
  ('raw_excel_cadences', 'QA009', 'CRITICAL'), ('raw_excel_cadences', 'QA010', 'WARNING'),
  ('raw_excel_progressions', 'QA011', 'CRITICAL'), ('raw_excel_progressions', 'QA012', 'WARNING'),
  ('raw_excel_progressions', 'QC008', 'WARNING'),
  ('raw_excel_changements', 'QB004', 'CRITICAL'), ('raw_excel_changements', 'QA013', 'WARNING'),
  ('raw_excel_changements', 'QC009', 'WARNING')
) AS t(source_table, rule_code, severity)
"""

RULE_VIOLATION_COUNTS = f"""
WITH hits AS ({ALL_HITS}), rows AS ({ALL_ROWS}), rules AS ({RULE_LIST})
SELECT r.source_table, r.rule_code, r.severity, count(h.source_row_id) AS violations
FROM rules r
LEFT JOIN hits h ON h.source_table = r.source_table AND h.rule_code = r.rule_code
WHERE r.source_table IN (SELECT DISTINCT source_table FROM rows)
GROUP BY r.source_table, r.rule_code, r.severity
"""

QUALITY_TABLE_REPORT = f"""
WITH s AS ({QUALITY_RUN_STATS})
SELECT source_table, quality_rate_pct, coalesce(quality_rate_pct, 0) < 90 AS below_90,
       CAST(row_number() OVER (ORDER BY quality_rate_pct ASC NULLS LAST, source_table) AS INTEGER) AS position
FROM s
"""

QUALITY_GLOBAL_RATE = f"""
WITH s AS ({QUALITY_RUN_STATS})
SELECT CAST(coalesce(sum(rows_checked), 0) AS BIGINT) AS total_checked,
       CAST(coalesce(sum(rows_valid), 0) AS BIGINT) AS total_valid,
       CAST(CASE WHEN coalesce(sum(rows_checked), 0) = 0 THEN 0
                 ELSE CAST((sum(rows_valid) * 20000 + sum(rows_checked)) // (2 * sum(rows_checked)) AS DECIMAL(20,0)) / 100
            END AS DECIMAL(5,2)) AS global_rate_pct,
       coalesce(list_sort(list(source_table) FILTER (WHERE quality_rate_pct < 90)), []) AS tables_below_90
FROM s
"""

QUARANTINE_REASONS = f"""
WITH hits AS ({ALL_HITS}),
blocking AS (SELECT DISTINCT source_table, source_row_id, rule_code, severity FROM hits WHERE severity <> 'INFO'),
per_row AS (SELECT source_table, source_row_id, count(*) AS n FROM blocking GROUP BY 1, 2),
totals AS (SELECT source_table, count(*) AS total FROM per_row GROUP BY 1),
per_rule AS (
  SELECT b.source_table, b.rule_code, b.severity, count(*) AS quarantined_rows,
         count(*) FILTER (WHERE p.n = 1) AS sole_reason_rows
  FROM blocking b JOIN per_row p USING (source_table, source_row_id)
  GROUP BY 1, 2, 3
)
SELECT r.source_table, r.rule_code, r.severity, r.quarantined_rows, r.sole_reason_rows,
       CAST(CAST((r.quarantined_rows * 20000 + t.total) // (2 * t.total) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) AS share_pct
FROM per_rule r JOIN totals t USING (source_table)
"""

PLANNED_DOWNTIME_SHARE = f"""WITH {STAGING_CTES},
fa AS (
  SELECT m.machine, t.annee, t.semaine, r.est_planifie, a.duree_min
  FROM stg_arr a
  LEFT JOIN dim_m m ON m.machine = a.machine
  LEFT JOIN dim_r r ON r.type_arret = coalesce(a.type_arret, 'NON_RENSEIGNE') AND r.motif = coalesce(a.motif, 'NON_RENSEIGNE')
  LEFT JOIN dim_t t ON t.date = CAST(a.date_debut AS DATE)
),
w AS (
  SELECT machine, annee, semaine,
         CAST(coalesce(sum(duree_min) FILTER (WHERE est_planifie), 0) AS DECIMAL(20,2)) AS planned_min,
         CAST(coalesce(sum(duree_min) FILTER (WHERE NOT est_planifie), 0) AS DECIMAL(20,2)) AS unplanned_min
  FROM fa GROUP BY 1, 2, 3
)
SELECT machine, annee, semaine, planned_min, unplanned_min,
       CASE WHEN planned_min + unplanned_min <> 0
            THEN CAST(planned_min AS DOUBLE) * 100 / CAST(planned_min + unplanned_min AS DOUBLE) END AS planned_share_pct
FROM w"""

PRODUCT_KEY_CONFLICTS = f"""WITH {STAGING_CTES},
p AS (
  SELECT code_of,
         CASE WHEN regexp_matches(produit, '\\[([^\\]]+)\\]')
              THEN trim(regexp_extract(produit, '\\[([^\\]]+)\\]', 1), ' ') END AS code,
         trim(regexp_replace(produit, '^\\[[^\\]]+\\]\\s*-\\s*', ''), ' ') AS libelle
  FROM stg_real
)
SELECT code, count(DISTINCT libelle) AS n_labels, list_sort(list(DISTINCT libelle)) AS libelles,
       count(DISTINCT code_of) AS n_orders
FROM p WHERE code IS NOT NULL
GROUP BY code HAVING count(DISTINCT libelle) >= 2"""

# Cell-table ingestion over sheet_rows and ingestion_log.
_SHEETS = "('Realisations', 'Détails Arrêts', 'Détails Rebuts', 'Détails Cadences', 'Détails Progressions', 'Détails Changements')"
_TOKENS = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', "
    "'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

NULLIFY_TOKENS = f"""
SELECT file_name, sheet_name, row_no,
       list_transform(cells, lambda c: CASE WHEN c IN {_TOKENS} THEN NULL ELSE c END) AS cells
FROM sheet_rows WHERE row_no >= 1 AND sheet_name IN {_SHEETS}
"""

DROP_BLANK_ROWS = f"""
SELECT file_name, sheet_name, row_no FROM ({NULLIFY_TOKENS})
WHERE len(list_filter(cells, lambda c: c IS NOT NULL)) > 0
"""

_NORMALIZED = r"""
regexp_replace(regexp_replace(regexp_replace(
  translate(lower(regexp_replace(raw_header, '^\s+|\s+$', '', 'g')), 'éèêàâùûîïôö', 'eeeaauuiioo'),
  '\s+', '_', 'g'), '[^\p{L}\p{N}_]', '_', 'g'), '^_+|_+$', '', 'g')
"""

NORMALIZE_HEADERS = f"""
SELECT file_name, sheet_name, CAST(col_no AS INTEGER) AS col_no, raw_header, {_NORMALIZED} AS normalized
FROM (SELECT file_name, sheet_name, unnest(cells) AS raw_header, generate_subscripts(cells, 1) AS col_no
      FROM sheet_rows WHERE row_no = 0 AND sheet_name IN {_SHEETS})
"""

APPLY_ALIASES = f"""
SELECT file_name, sheet_name, col_no,
       CASE normalized
         WHEN 'duree__min' THEN 'duree_min' WHEN 'duree_totale__min' THEN 'duree_totale_min'
         WHEN 'duree_arrets__min' THEN 'duree_arrets_min' WHEN 'temps_net__min' THEN 'temps_net_min'
         WHEN 'cadence_reelle__pcs_min' THEN 'cadence_reelle' WHEN 'cadence_theorique__pcs_min' THEN 'cadence_theorique'
         WHEN 'type' THEN 'type_arret' WHEN 'ecart' THEN 'ecart_pct' WHEN 'disponibilite' THEN 'disponibilite_pct'
         WHEN 'performance' THEN 'performance_pct' WHEN 'qualite' THEN 'qualite_pct' WHEN 'trs' THEN 'trs_pct'
         ELSE normalized END AS column_name
FROM ({NORMALIZE_HEADERS})
"""

SKIP_INGESTED = f"""
WITH firsts AS (SELECT file_hash, min(file_name) AS file_name FROM sheet_rows GROUP BY file_hash),
with_data AS (SELECT DISTINCT file_name, file_hash, sheet_name FROM sheet_rows
              WHERE row_no >= 1 AND sheet_name IN {_SHEETS})
SELECT d.file_name, d.file_hash, d.sheet_name
FROM with_data d JOIN firsts f ON f.file_hash = d.file_hash AND f.file_name = d.file_name
WHERE NOT EXISTS (SELECT 1 FROM ingestion_log l WHERE l.file_hash = d.file_hash AND l.sheet_name = d.sheet_name)
"""

_LOADED_COUNTS = f"""
SELECT k.file_name, k.file_hash, k.sheet_name, CAST(count(b.row_no) AS INTEGER) AS rows_ingested
FROM ({SKIP_INGESTED}) k
LEFT JOIN ({DROP_BLANK_ROWS}) b ON b.file_name = k.file_name AND b.sheet_name = k.sheet_name
GROUP BY k.file_name, k.file_hash, k.sheet_name
"""

INGESTION_SUMMARY = f"""
WITH listed AS (SELECT DISTINCT file_name, sheet_name FROM sheet_rows WHERE row_no >= 1 AND sheet_name IN {_SHEETS})
SELECT l.file_name, l.sheet_name,
       CASE WHEN c.rows_ingested IS NULL THEN 'skipped (duplicate)'
            ELSE CAST(c.rows_ingested AS VARCHAR) || ' rows ingested' END AS status,
       CAST(coalesce(c.rows_ingested, 0) AS BIGINT) AS rows_loaded
FROM listed l LEFT JOIN ({_LOADED_COUNTS}) c ON c.file_name = l.file_name AND c.sheet_name = l.sheet_name
"""

RECORD_INGESTION = f"""
SELECT filename, file_hash, sheet_name, rows_ingested, ingested_at, dag_run_id FROM ingestion_log
UNION ALL
SELECT file_name, file_hash, sheet_name, rows_ingested, TIMESTAMP '2026-09-01 00:00:00', 'run_1'
FROM ({_LOADED_COUNTS})
"""

_RULE_COUNTS = """
SELECT * FROM (VALUES ('raw_excel_realisations', 11), ('raw_excel_arrets', 7), ('raw_excel_rebuts', 4),
  ('raw_excel_cadences', 12), ('raw_excel_progressions', 3), ('raw_excel_changements', 3)) AS t(source_table, n_rules)
"""

_ROW_HITS = f"""
WITH hits AS ({ALL_HITS}), rows AS ({ALL_ROWS})
SELECT r.source_table, r._id,
       bool_or(h.severity IN ('CRITICAL', 'WARNING')) AS blocked,
       bool_or(h.severity = 'CRITICAL') AS critical,
       count(DISTINCT h.rule_code) FILTER (WHERE h.severity = 'INFO') AS n_info,
       list_sort(list(DISTINCT h.rule_code) FILTER (WHERE h.severity = 'INFO')) AS info_codes,
       list_sort(list(DISTINCT h.rule_code) FILTER (WHERE h.severity IN ('CRITICAL', 'WARNING'))) AS failed_rules
FROM rows r LEFT JOIN hits h ON h.source_table = r.source_table AND h.source_row_id = r._id
GROUP BY r.source_table, r._id
"""

_SCORED = f"""
SELECT p.*, c.n_rules,
       CAST(CAST(((c.n_rules - p.n_info) * 20000 + c.n_rules) // (2 * c.n_rules) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2))
         AS quality_score
FROM ({_ROW_HITS}) p JOIN ({_RULE_COUNTS}) c USING (source_table)
WHERE NOT coalesce(p.blocked, false)
"""

QUALITY_SCORES = f"""
SELECT source_table, _id, CAST(n_info AS INTEGER) AS n_info, CAST(n_rules AS INTEGER) AS n_rules, quality_score
FROM ({_SCORED})
"""

ROUTE_VALIDATED = f"""
SELECT source_table, _id, quality_score,
       CASE WHEN coalesce(len(info_codes), 0) = 0 THEN 'VALID' ELSE array_to_string(info_codes, ', ') END AS quality_flags,
       TIMESTAMP '2026-09-01 00:00:00' AS validated_at, 'run_1' AS validated_dag_run_id
FROM ({_SCORED})
"""

ROUTE_QUARANTINE = f"""
SELECT source_table, _id, failed_rules, CASE WHEN critical THEN 'CRITICAL' ELSE 'WARNING' END AS severity_max,
       TIMESTAMP '2026-09-01 00:00:00' AS quarantined_at, 'run_1' AS quarantine_dag_run_id
FROM ({_ROW_HITS}) WHERE coalesce(blocked, false)
"""

_KEPT_ROWS = f"""
SELECT n.file_name, n.sheet_name, n.row_no, n.cells, h.names
FROM ({NULLIFY_TOKENS}) n
JOIN (SELECT file_name, sheet_name, list(column_name ORDER BY col_no) AS names FROM ({APPLY_ALIASES}) GROUP BY 1, 2) h
  USING (file_name, sheet_name)
WHERE len(list_filter(n.cells, lambda c: c IS NOT NULL)) > 0
"""

_DATE_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?$|^(\d{4})-(\d{2})-(\d{2})( (\d{2}):(\d{2}):(\d{2}))?$"

PARSE_TIMESTAMPS = f"""
WITH dcols AS (
  SELECT * FROM (VALUES ('Realisations', 'date_debut'), ('Realisations', 'date_fin'),
    ('Détails Arrêts', 'date_debut'), ('Détails Arrêts', 'date_fin'), ('Détails Rebuts', 'date_saisie'),
    ('Détails Progressions', 'date_rapport'), ('Détails Changements', 'date_debut'), ('Détails Changements', 'date_fin')
  ) AS t(sheet_name, column_name)
),
cells AS (
  SELECT k.file_name, k.sheet_name, k.row_no, d.column_name, k.cells[list_position(k.names, d.column_name)] AS raw
  FROM ({_KEPT_ROWS}) k JOIN dcols d USING (sheet_name)
  WHERE coalesce(list_position(k.names, d.column_name), 0) > 0
)
SELECT file_name, sheet_name, row_no, column_name, raw,
       CASE WHEN regexp_matches(raw, '{_DATE_SHAPE}') THEN coalesce(
         try_strptime(raw, '%d/%m/%Y %H:%M:%S'), try_strptime(raw, '%d/%m/%Y %H:%M'), try_strptime(raw, '%d/%m/%Y'),
         try_strptime(raw, '%Y-%m-%d %H:%M:%S'), try_strptime(raw, '%Y-%m-%d')) END AS value
FROM cells
"""

COERCE_NUMERICS = f"""
WITH pos AS (
  SELECT k.*, unnest(range(1, len(k.names) + 1)) AS i FROM ({_KEPT_ROWS}) k
)
SELECT file_name, sheet_name, row_no, names[i] AS column_name, cells[i] AS raw,
       CASE WHEN regexp_matches(cells[i], '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$')
            THEN try_cast(cells[i] AS DECIMAL(38,10)) END AS value
FROM pos
WHERE regexp_matches(names[i], 'pct|min|qte|quantite|duree|effectif|cadence|ecart|cumul')
"""


def _typed_column(name: str, type_name: str) -> str:
    from plantline.schemas import BRONZE_COLUMNS, SHEET_TABLES

    sheets = ", ".join(f"'{s}'" for s, t in SHEET_TABLES.items() if name in dict(BRONZE_COLUMNS[t]))
    raw = (
        f"(CASE WHEN sheet_name IN ({sheets}) AND coalesce(list_position(names, '{name}'), 0) > 0 "
        f"THEN cells[list_position(names, '{name}')] END)"
    )
    number = f"CASE WHEN regexp_matches({raw}, '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN try_cast({raw} AS DECIMAL(38,10)) END"
    if type_name.startswith("timestamp"):
        value = (
            f"CASE WHEN regexp_matches({raw}, '{_DATE_SHAPE}') THEN coalesce(try_strptime({raw}, '%d/%m/%Y %H:%M:%S'), "
            f"try_strptime({raw}, '%d/%m/%Y %H:%M'), try_strptime({raw}, '%d/%m/%Y'), "
            f"try_strptime({raw}, '%Y-%m-%d %H:%M:%S'), try_strptime({raw}, '%Y-%m-%d')) END"
        )
    elif type_name == "int":
        value = f"try_cast(round({number}, 0) AS INTEGER)"
    elif type_name.startswith("decimal"):
        scale = int(type_name.rstrip(")").split(",")[1])
        value = f"try_cast(round({number}, {scale}) AS {type_name.upper()})"
    else:
        value = raw
    return f"{value} AS {name}"


def _append_bronze_sql() -> str:
    from plantline.schemas import SHEET_TABLES, all_data_columns

    target = " ".join(f"WHEN '{s}' THEN '{t}'" for s, t in SHEET_TABLES.items())
    cols = ",\n  ".join(_typed_column(n, t) for n, t in all_data_columns())
    return f"SELECT CASE sheet_name {target} END AS target_table, file_name, row_no,\n  {cols}\nFROM ({_KEPT_ROWS})"


# Typed rows of every dropped sheet, one expression per bronze column.
APPEND_BRONZE = _append_bronze_sql()

ADD_LINEAGE = f"""
WITH k AS ({SKIP_INGESTED}),
r AS (
  SELECT CASE x.sheet_name WHEN 'Realisations' THEN 'raw_excel_realisations' WHEN 'Détails Arrêts' THEN 'raw_excel_arrets'
           WHEN 'Détails Rebuts' THEN 'raw_excel_rebuts' WHEN 'Détails Cadences' THEN 'raw_excel_cadences'
           WHEN 'Détails Progressions' THEN 'raw_excel_progressions' ELSE 'raw_excel_changements' END AS target_table,
         x.file_name, x.row_no
  FROM ({_KEPT_ROWS}) x JOIN k ON k.file_name = x.file_name AND k.sheet_name = x.sheet_name
),
per_file AS (SELECT target_table, file_name, count(*) AS n FROM r GROUP BY 1, 2),
offs AS (
  SELECT target_table, file_name,
         coalesce(sum(n) OVER (PARTITION BY target_table ORDER BY file_name
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
  FROM per_file
),
mx AS ({" UNION ALL ".join(f"SELECT '{t}' AS target_table, max(_id) AS m FROM {t}" for t in _TABLE_RULES)})
SELECT r.target_table, r.file_name, r.row_no,
       CAST(coalesce(mx.m, 0) + o.offs + row_number() OVER (PARTITION BY r.target_table, r.file_name ORDER BY r.row_no)
            AS BIGINT) AS _id,
       r.file_name AS _source_file, TIMESTAMP '2026-09-01 00:00:00' AS _ingested_at, 'run_1' AS _dag_run_id
FROM r JOIN offs o USING (target_table, file_name) LEFT JOIN mx USING (target_table)
"""

QUALITY_RUN = f"""
SELECT 'run_1' AS dag_run_id, s.*, TIMESTAMP '2026-09-01 00:00:00' AS run_at FROM ({QUALITY_RUN_STATS}) s
"""

PUBLISH_TABLE = DIM_MACHINE

GOLD_FULL_REFRESH = f"""
SELECT 'dim_machine' AS model, (SELECT count(*) FROM ({DIM_MACHINE})) AS rows
UNION ALL SELECT 'dim_produit', (SELECT count(*) FROM ({DIM_PRODUIT}))
UNION ALL SELECT 'dim_motif_arret', (SELECT count(*) FROM ({DIM_MOTIF_ARRET}))
UNION ALL SELECT 'dim_temps', (SELECT count(*) FROM ({DIM_TEMPS}))
UNION ALL SELECT 'fact_production', (SELECT count(*) FROM ({FACT_PRODUCTION}))
UNION ALL SELECT 'fact_arrets', (SELECT count(*) FROM ({FACT_ARRETS}))
UNION ALL SELECT 'fact_rebuts', (SELECT count(*) FROM ({FACT_REBUTS}))
UNION ALL SELECT 'production_features', (SELECT count(*) FROM ({PRODUCTION_FEATURES}))
"""
