"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over the raw tables registered as
views under their own names. The tests run it in DuckDB and compare with
the Spark job. The queries favour plainness over speed: windows over whole
tables, row-at-a-time text functions.

DuckDB's regular expressions (RE2) have no lookarounds and an ASCII-only
``\\s``, so white space is spelled out and the strength rules are rewritten
with capture groups.
"""

from __future__ import annotations

from shortfall.sources.raw import HEADERS

# Unicode white space as Python's str.isspace sees it, in RE2 syntax.
WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _blank(x: str) -> str:
    return f"nullif({_strip(x)}, '')"


def _norm(x: str) -> str:
    return f"upper(regexp_replace(translate({_blank(x)}, '；，', ';,'), '{WS}+', ' ', 'g'))"


def _label(x: str) -> str:
    return f"upper({_blank(x)})"


def _strength(x: str) -> str:
    t = f"translate({_norm(x)}, '．', '.')"
    t = f"regexp_replace({t}, '(\\p{{Nd}}) ([A-Z%])', '\\1\\2', 'g')"
    for _ in range(2):
        t = f"regexp_replace({t}, '([A-Z%])(?: / ?|/ )([A-Z])', '\\1/\\2', 'g')"
    return f"regexp_replace({t}, '\\b0+(\\d)', '\\1', 'g')"


def _key(x: str) -> str:
    d = f"regexp_replace({x}, '\\P{{Nd}}', '', 'g')"
    return f"(CASE WHEN length({d}) >= 5 THEN right({d}, 5) END)"


def _lic_id(url: str) -> str:
    raw = f"nullif(regexp_extract({_strip(url)}, '^[^?#]*\\?(?:[^&#]*&)*?licId=([^&#]+)', 1), '')"
    escaped = f"regexp_replace(replace({raw}, '+', ' '), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)', '%25\\\\1', 'g')"
    return f"nullif(regexp_replace(url_decode({escaped}), '^\\s+$', ''), '')"


def _slash_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({x}, '%Y/%m/%d') AS DATE) END)")


def _notice_date(x: str) -> str:
    dash = (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")
    return f"coalesce({_slash_date(x)}, {dash})"


def _num(x: str) -> str:
    return f"(CASE WHEN isnan(try_cast({x} AS DOUBLE)) THEN NULL ELSE try_cast({x} AS DOUBLE) END)"


def _match_name(x: str) -> str:
    return f"upper(regexp_replace(translate({_blank(x)}, '\"“”', ''), '{WS}+', '', 'g'))"


def _severe(x: str) -> str:
    t = _match_name(x)
    return f"coalesce(starts_with({t}, '1') OR contains({t}, '第一級'), false)"


DOMESTIC = "('TW', 'TAIWAN', 'ROC', 'R.O.C.', '台灣', '臺灣')"

CATALOG_TEXT = f"""
SELECT src_line, {_norm('composition')} AS composition_normalized,
       {_norm('dosage_form')} AS dosage_form_normalized, {_norm('atc_code')} AS atc_code_normalized
FROM benefit_items
"""

STRENGTH_FORMS = f"SELECT src_line, {_strength('composition')} AS strength_normalized FROM benefit_items"

SUPPLIER_LABELS = f"""
SELECT src_line, {_label('license_number')} AS license_no, {_label('manufacturer_name')} AS manufacturer,
       {_label('manufacturer_country')} AS country,
       CASE WHEN {_label('manufacturer_country')} IS NULL THEN NULL
            ELSE {_label('manufacturer_country')} IN {DOMESTIC} END AS is_domestic
FROM drug_licenses
"""

_LICENSE_KEYS_CTE = f"""
lk AS (SELECT src_line, license_number AS license_no, {_key('license_number')} AS license_key FROM drug_licenses),
lk2 AS (SELECT *, CASE WHEN license_key IS NULL THEN NULL
                       ELSE count(*) OVER (PARTITION BY license_key) END AS key_collisions,
               CASE WHEN license_key IS NULL THEN false
                    ELSE src_line = min(src_line) OVER (PARTITION BY license_key) END AS is_key_winner
        FROM lk)
"""

LICENSE_KEYS = f"""
WITH {_LICENSE_KEYS_CTE}
SELECT src_line, license_no, license_key, is_key_winner, key_collisions FROM lk2
"""

ITEM_LICENSE_KEYS = f"""
SELECT src_line, drug_code, {_lic_id('license_url')} AS lic_id, {_key(_lic_id('license_url'))} AS license_key
FROM benefit_items
"""

_LATEST_CTE = f"""
ver AS (SELECT *, {_num('valid_to')} AS vt, {_num('valid_from')} AS vf FROM benefit_items),
ranked AS (SELECT *, row_number() OVER (PARTITION BY drug_code ORDER BY vt DESC NULLS LAST, vf DESC NULLS LAST,
                                        src_line) AS rn,
                  count(*) OVER (PARTITION BY drug_code) AS versions
           FROM ver),
cur AS (SELECT * FROM ranked WHERE rn = 1)
"""

LATEST_ITEM_VERSIONS = f"""
WITH {_LATEST_CTE}
SELECT drug_code, src_line, valid_from, valid_to, versions FROM cur
"""

_MASTER_CTE = f"""
{_LATEST_CTE},
lic AS (SELECT *, {_key('license_number')} AS license_key FROM drug_licenses),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY license_key ORDER BY src_line) AS rk
                       FROM lic WHERE license_key IS NOT NULL) WHERE rk = 1),
linked AS (
  SELECT c.drug_code, {_key(_lic_id('c.license_url'))} AS item_key, w.src_line AS license_src_line,
         w.license_number AS license_no, w.expiry_date AS license_expiry_date,
         coalesce(c.chinese_name, w.chinese_name) AS product_name,
         coalesce(w.main_ingredients, c.composition) AS ingredient,
         coalesce(c.dosage_form, w.dosage_form) AS dosage_form,
         c.composition AS strength, {_norm('c.atc_code')} AS atc_code,
         coalesce(w.manufacturer_name, c.plant_name) AS manufacturer,
         coalesce(w.applicant_name, c.vendor) AS applicant,
         w.manufacturer_country AS country
  FROM cur c LEFT JOIN win w ON {_key(_lic_id('c.license_url'))} = w.license_key),
master AS (
  SELECT *, concat_ws('|', coalesce(ingredient_normalized, 'UNKNOWN'), coalesce(dosage_form_normalized, 'UNKNOWN'),
                      coalesce(strength_normalized, 'UNKNOWN'), coalesce(atc_code, 'UNKNOWN'))
            AS shortage_group_key,
         license_no IS NOT NULL AS matched_license
  FROM (SELECT *, {_norm('ingredient')} AS ingredient_normalized, {_norm('dosage_form')} AS dosage_form_normalized,
               {_strength('strength')} AS strength_normalized
        FROM linked))
"""

PRODUCT_MASTER = f"""
WITH {_MASTER_CTE}
SELECT drug_code, license_no, product_name, ingredient, dosage_form, strength, atc_code, manufacturer, applicant,
       country, ingredient_normalized, dosage_form_normalized, strength_normalized, shortage_group_key,
       matched_license
FROM master
"""

ITEM_LICENSE_LINK = f"""
WITH {_MASTER_CTE}
SELECT drug_code, item_key AS license_key, license_src_line, license_no, license_no IS NOT NULL AS matched
FROM linked
"""

MASTER_MATCH_AUDIT = f"""
WITH {_MASTER_CTE}
SELECT drug_code, (SELECT count(*) FROM master) AS master_rows,
       (SELECT coalesce(avg(CASE WHEN matched_license THEN 1.0 ELSE 0.0 END), 0.0) FROM master) AS matched_share
FROM master WHERE NOT matched_license
"""

_SUPPLY_CTE = f"""
{_MASTER_CTE},
act AS (SELECT drug_code, shortage_group_key, {_slash_date('license_expiry_date')} AS expiry_date, license_no,
               manufacturer, country
        FROM master),
act2 AS (SELECT *, license_no IS NOT NULL AND (expiry_date IS NULL OR expiry_date >= DATE '2026-06-30') AS is_active,
                coalesce(license_no IS NOT NULL AND expiry_date BETWEEN DATE '2026-06-30'
                         AND CAST(DATE '2026-06-30' + INTERVAL 180 DAY AS DATE), false) AS is_expiring
         FROM act),
lic_counts AS (
  SELECT shortage_group_key,
         count(DISTINCT CASE WHEN is_active THEN {_label('license_no')} END) AS active_license_count,
         count(DISTINCT CASE WHEN is_expiring THEN {_label('license_no')} END) AS expiring_license_count
  FROM act2 GROUP BY shortage_group_key),
maker AS (
  SELECT shortage_group_key, mk, arg_min_null(ct, drug_code) AS country
  FROM (SELECT shortage_group_key, drug_code, {_label('manufacturer')} AS mk, {_label('country')} AS ct FROM master)
  GROUP BY shortage_group_key, mk),
imports AS (
  SELECT shortage_group_key,
         count(*) FILTER (WHERE mk IS NOT NULL AND country IS NOT NULL AND country NOT IN {DOMESTIC})
           AS imported_manufacturers,
         count(mk) AS manufacturer_count
  FROM maker GROUP BY shortage_group_key),
supply AS (
  SELECT l.shortage_group_key, active_license_count, manufacturer_count,
         CASE WHEN manufacturer_count > 0 THEN imported_manufacturers / manufacturer_count ELSE 0.0 END
           AS import_manufacturer_ratio,
         manufacturer_count = 1 AS single_supplier_flag, expiring_license_count, imported_manufacturers
  FROM lic_counts l JOIN imports i USING (shortage_group_key))
"""

LICENSE_ACTIVITY = f"""
WITH {_SUPPLY_CTE}
SELECT drug_code, shortage_group_key, expiry_date, is_active, is_expiring FROM act2
"""

GROUP_LICENSE_COUNTS = f"""
WITH {_SUPPLY_CTE}
SELECT shortage_group_key, active_license_count, expiring_license_count FROM lic_counts
"""

SUPPLIER_CONCENTRATION = f"""
WITH {_SUPPLY_CTE}
SELECT shortage_group_key, manufacturer_count, single_supplier_flag FROM supply
"""

IMPORT_DEPENDENCE = f"""
WITH {_SUPPLY_CTE}
SELECT shortage_group_key, imported_manufacturers, manufacturer_count, import_manufacturer_ratio FROM supply
"""

SUPPLY_FEATURES = f"""
WITH {_SUPPLY_CTE}
SELECT shortage_group_key, active_license_count, manufacturer_count, import_manufacturer_ratio,
       single_supplier_flag, expiring_license_count
FROM supply
"""

_CLAIMS_CTE = f"""
claims AS (
  SELECT src_line, CAST(trunc({_num('claim_year')}) AS INTEGER) AS claim_year, {_blank('drug_code')} AS drug_code,
         coalesce(try_cast(bundled_qty_total AS DECIMAL(38,12)),
                  try_cast({_num('bundled_qty_total')} AS DECIMAL(38,12)), CAST(0 AS DECIMAL(38,12))) AS qty
  FROM benefit_claims
  WHERE {_num('claim_year')} IS NOT NULL AND {_blank('drug_code')} IS NOT NULL)
"""

CLAIMS_CLEAN = f"""
WITH {_CLAIMS_CTE}
SELECT src_line, claim_year, drug_code, CAST(qty AS DOUBLE) AS claim_qty FROM claims
"""

_DEMAND_CTE = f"""
{_MASTER_CTE},
{_CLAIMS_CTE},
joined AS (SELECT c.*, m.shortage_group_key
           FROM claims c JOIN (SELECT DISTINCT drug_code, shortage_group_key FROM master) m USING (drug_code)),
latest AS (SELECT max(claim_year) AS y FROM joined),
annual AS (SELECT shortage_group_key, claim_year, sum(qty) AS qty, count(DISTINCT drug_code) AS codes
           FROM joined GROUP BY shortage_group_key, claim_year),
tot AS (SELECT shortage_group_key, qty AS total FROM annual WHERE claim_year = (SELECT y FROM latest)),
pct AS (SELECT shortage_group_key, total,
               (rank() OVER (ORDER BY total) + count(*) OVER (PARTITION BY total) - 1 + rank() OVER (ORDER BY total))
                 / 2.0 / count(*) OVER () AS demand_rank_percentile
        FROM tot),
per_code AS (SELECT shortage_group_key, drug_code, sum(qty) AS q FROM joined
             WHERE claim_year = (SELECT y FROM latest) GROUP BY shortage_group_key, drug_code),
share AS (SELECT shortage_group_key,
                 CASE WHEN sum(q) <> 0 THEN CAST(max(q) AS DOUBLE) / CAST(sum(q) AS DOUBLE) ELSE 0.0 END
                   AS demand_share_within_group
          FROM per_code GROUP BY shortage_group_key),
trend AS (
  SELECT shortage_group_key,
         max(CASE WHEN claim_year = (SELECT y FROM latest) THEN CAST(qty AS DOUBLE) END) AS q0,
         max(CASE WHEN claim_year = (SELECT y FROM latest) - 1 THEN CAST(qty AS DOUBLE) END) AS q1,
         max(CASE WHEN claim_year = (SELECT y FROM latest) - 2 THEN CAST(qty AS DOUBLE) END) AS q2
  FROM annual GROUP BY shortage_group_key
  HAVING count(*) FILTER (WHERE claim_year = (SELECT y FROM latest)) > 0),
trend2 AS (
  SELECT shortage_group_key,
         CASE WHEN q1 IS NOT NULL AND q1 <> 0 THEN (q0 - q1) / q1 END AS claim_qty_yoy_growth,
         CASE WHEN q1 IS NOT NULL AND q2 IS NOT NULL AND (q0 + q1 + q2) / 3.0 <> 0
              THEN sqrt(((q0 - (q0 + q1 + q2) / 3.0) ^ 2 + (q1 - (q0 + q1 + q2) / 3.0) ^ 2
                         + (q2 - (q0 + q1 + q2) / 3.0) ^ 2) / 2.0) / ((q0 + q1 + q2) / 3.0) END AS claim_qty_3y_cv
  FROM trend)
"""

ANNUAL_GROUP_DEMAND = f"""
WITH {_DEMAND_CTE}
SELECT shortage_group_key, claim_year, CAST(qty AS DOUBLE) AS claim_qty, codes FROM annual
"""

CLAIM_YEAR_COVERAGE = f"""
WITH {_DEMAND_CTE}
SELECT claim_year, claim_year = (SELECT y FROM latest) AS is_latest, count(*) AS claim_rows
FROM joined GROUP BY claim_year
"""

DEMAND_PERCENTILE = f"""
WITH {_DEMAND_CTE}
SELECT shortage_group_key, CAST(total AS DOUBLE) AS total_claim_qty_latest_year, demand_rank_percentile FROM pct
"""

DEMAND_TREND = f"""
WITH {_DEMAND_CTE}
SELECT shortage_group_key, claim_qty_yoy_growth, claim_qty_3y_cv FROM trend2
"""

DEMAND_FEATURES = f"""
WITH {_DEMAND_CTE}
SELECT p.shortage_group_key, CAST(p.total AS DOUBLE) AS total_claim_qty_latest_year, p.demand_rank_percentile,
       s.demand_share_within_group, t.claim_qty_yoy_growth, t.claim_qty_3y_cv
FROM pct p JOIN share s USING (shortage_group_key) JOIN trend2 t USING (shortage_group_key)
"""

_RECALL_ONLY = f"""
rec AS (SELECT src_line, {_notice_date('notice_date')} AS recall_date, {_severe('recall_level')} AS is_severe,
               {_match_name('product')} AS match_name,
               list_filter(list_transform(string_split_regex({_strip('license_numbers')},
                                                             '(?:[、,;；]|{WS})+'),
                                          lambda t: {_key('t')}), lambda k: k IS NOT NULL) AS keys
        FROM drug_recalls),
idx_key AS (SELECT DISTINCT {_key('license_no')} AS license_key, shortage_group_key FROM master
            WHERE {_key('license_no')} IS NOT NULL),
idx_name AS (SELECT DISTINCT {_match_name('product_name')} AS match_name, shortage_group_key FROM master
             WHERE {_match_name('product_name')} IS NOT NULL),
matches AS (
  SELECT DISTINCT src_line, shortage_group_key, 'high' AS match_confidence
  FROM (SELECT src_line, unnest(keys) AS license_key FROM rec) JOIN idx_key USING (license_key)
  UNION
  SELECT DISTINCT r.src_line, i.shortage_group_key, 'low' AS match_confidence
  FROM rec r JOIN idx_name i ON r.match_name = i.match_name
  WHERE coalesce(len(r.keys), 0) = 0),
mev AS (SELECT m.*, r.recall_date, r.is_severe FROM matches m JOIN rec r USING (src_line)),
trail AS (
  SELECT shortage_group_key,
         count(DISTINCT src_line) FILTER (WHERE recall_date BETWEEN CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE)
                                          AND DATE '2026-06-30') AS recall_count_12m,
         count(DISTINCT src_line) FILTER (WHERE recall_date BETWEEN CAST(DATE '2026-06-30' - INTERVAL 24 MONTH AS DATE)
                                          AND DATE '2026-06-30') AS recall_count_24m,
         coalesce(bool_or(is_severe), false) AS severe_recall_flag,
         max(recall_date) AS latest_recall_date,
         CASE WHEN bool_or(match_confidence = 'high') THEN 'high' ELSE 'low' END AS match_confidence
  FROM mev GROUP BY shortage_group_key),
recall AS (
  SELECT g.shortage_group_key, coalesce(recall_count_12m, 0) AS recall_count_12m,
         coalesce(recall_count_24m, 0) AS recall_count_24m, coalesce(severe_recall_flag, false) AS severe_recall_flag,
         latest_recall_date, coalesce(match_confidence, 'none') AS match_confidence
  FROM (SELECT DISTINCT shortage_group_key FROM master) g LEFT JOIN trail t USING (shortage_group_key))
"""

_RECALL_CTE = _MASTER_CTE + ",\n" + _RECALL_ONLY

RECALL_EVENTS_CLEAN = f"""
WITH {_RECALL_CTE}
SELECT src_line, recall_date, is_severe, recall_date IS NOT NULL AS date_valid FROM rec
"""

RECALL_MATCH_NAMES = f"""
WITH {_RECALL_CTE}
SELECT src_line, match_name, coalesce(len(keys), 0) > 0 AS has_license_key FROM rec
"""

RECALL_MATCHES = f"""
WITH {_RECALL_CTE}
SELECT src_line, shortage_group_key, match_confidence FROM matches
"""

TRAILING_RECALL_COUNTS = f"""
WITH {_RECALL_CTE}
SELECT shortage_group_key, recall_count_12m, recall_count_24m FROM trail
"""

RECALL_HISTORY = f"""
WITH {_RECALL_CTE}
SELECT shortage_group_key, severe_recall_flag, latest_recall_date, match_confidence FROM trail
"""

RECALL_FEATURES = f"""
WITH {_RECALL_CTE}
SELECT * FROM recall
"""

RECALL_MATCH_COVERAGE = f"""
WITH {_RECALL_CTE}
SELECT count(DISTINCT src_line) AS matched_recalls, (SELECT count(*) FROM drug_recalls) AS total_recalls,
       max(recall_date) AS latest_matched_date
FROM mev
"""


def _clamp(x: str, hi: str = "100.0") -> str:
    v = f"CAST({x} AS DOUBLE)"
    return f"greatest(0.0, least({hi}, coalesce(CASE WHEN isnan({v}) THEN NULL ELSE {v} END, 0.0)))"


_SCORES_CTE = f"""
{_SUPPLY_CTE},
{_CLAIMS_CTE},
joined AS (SELECT c.*, m.shortage_group_key
           FROM claims c JOIN (SELECT DISTINCT drug_code, shortage_group_key FROM master) m USING (drug_code)),
latest AS (SELECT max(claim_year) AS y FROM joined),
annual AS (SELECT shortage_group_key, claim_year, sum(qty) AS qty FROM joined GROUP BY shortage_group_key, claim_year),
tot AS (SELECT shortage_group_key, qty AS total FROM annual WHERE claim_year = (SELECT y FROM latest)),
pct AS (SELECT shortage_group_key, total,
               (rank() OVER (ORDER BY total) + count(*) OVER (PARTITION BY total) - 1 + rank() OVER (ORDER BY total))
                 / 2.0 / count(*) OVER () AS demand_rank_percentile
        FROM tot),
per_code AS (SELECT shortage_group_key, drug_code, sum(qty) AS q FROM joined
             WHERE claim_year = (SELECT y FROM latest) GROUP BY shortage_group_key, drug_code),
share AS (SELECT shortage_group_key,
                 CASE WHEN sum(q) <> 0 THEN CAST(max(q) AS DOUBLE) / CAST(sum(q) AS DOUBLE) ELSE 0.0 END
                   AS demand_share_within_group
          FROM per_code GROUP BY shortage_group_key),
trend AS (
  SELECT shortage_group_key,
         max(CASE WHEN claim_year = (SELECT y FROM latest) THEN CAST(qty AS DOUBLE) END) AS q0,
         max(CASE WHEN claim_year = (SELECT y FROM latest) - 1 THEN CAST(qty AS DOUBLE) END) AS q1,
         max(CASE WHEN claim_year = (SELECT y FROM latest) - 2 THEN CAST(qty AS DOUBLE) END) AS q2
  FROM annual GROUP BY shortage_group_key
  HAVING count(*) FILTER (WHERE claim_year = (SELECT y FROM latest)) > 0),
demand AS (
  SELECT p.shortage_group_key, p.demand_rank_percentile, s.demand_share_within_group,
         CASE WHEN q1 IS NOT NULL AND q1 <> 0 THEN (q0 - q1) / q1 END AS claim_qty_yoy_growth,
         CASE WHEN q1 IS NOT NULL AND q2 IS NOT NULL AND (q0 + q1 + q2) / 3.0 <> 0
              THEN sqrt(((q0 - (q0 + q1 + q2) / 3.0) ^ 2 + (q1 - (q0 + q1 + q2) / 3.0) ^ 2
                         + (q2 - (q0 + q1 + q2) / 3.0) ^ 2) / 2.0) / ((q0 + q1 + q2) / 3.0) END AS claim_qty_3y_cv
  FROM pct p JOIN share s USING (shortage_group_key) JOIN trend t USING (shortage_group_key)),
{_RECALL_ONLY},
feat AS (
  SELECT g.shortage_group_key, s.active_license_count, s.single_supplier_flag, s.import_manufacturer_ratio,
         s.expiring_license_count, d.shortage_group_key IS NOT NULL AS demand_available,
         d.demand_rank_percentile, d.demand_share_within_group, d.claim_qty_yoy_growth, d.claim_qty_3y_cv,
         r.recall_count_12m, r.recall_count_24m, r.severe_recall_flag
  FROM (SELECT DISTINCT shortage_group_key FROM master) g
  LEFT JOIN supply s USING (shortage_group_key)
  LEFT JOIN demand d USING (shortage_group_key)
  LEFT JOIN recall r USING (shortage_group_key)),
comp AS (
  SELECT shortage_group_key, demand_available,
         {_clamp('''(CASE WHEN active_license_count IS NULL OR active_license_count <= 0 THEN 60.0
                    WHEN active_license_count = 1 THEN 45.0 WHEN active_license_count = 2 THEN 20.0 ELSE 0.0 END)
                   + CASE WHEN coalesce(single_supplier_flag, false) THEN 35.0 ELSE 0.0 END
                   + ''' + _clamp('import_manufacturer_ratio', '1.0') + ''' * 15.0
                   + coalesce(expiring_license_count, 0) * 10.0''')} AS supply_score,
         CASE WHEN demand_available THEN {_clamp(_clamp('demand_rank_percentile', '1.0') + ' * 70.0 + '
                                                   + _clamp('demand_share_within_group', '1.0') + ' * 20.0'
                                                   + ' + CASE WHEN claim_qty_yoy_growth > 0 THEN '
                                                   + _clamp('claim_qty_yoy_growth / 1.0', '1.0')
                                                   + ' * 10.0 ELSE 0.0 END'
                                                   + ' + CASE WHEN claim_qty_3y_cv > 0 THEN '
                                                   + _clamp('claim_qty_3y_cv / 1.0', '1.0')
                                                   + ' * 10.0 ELSE 0.0 END')} ELSE 0.0 END AS demand_score,
         {_clamp('coalesce(recall_count_12m, 0) * 35.0 + coalesce(recall_count_24m, 0) * 15.0'
                 ' + CASE WHEN coalesce(severe_recall_flag, false) THEN 50.0 ELSE 0.0 END')} AS recall_score
  FROM feat),
scores AS (
  SELECT shortage_group_key, supply_score, demand_score, recall_score, 0.0 AS global_shortage_score,
         0.0 AS price_or_exit_score,
         {_clamp('(35.0 * supply_score + CASE WHEN demand_available THEN 25.0 * demand_score ELSE 0.0 END'
                 ' + 20.0 * recall_score) / (55.0 + CASE WHEN demand_available THEN 25.0 ELSE 0.0 END)')}
           AS total_risk_score
  FROM comp),
scored AS (
  SELECT *, CASE WHEN total_risk_score >= 70 THEN 'High' WHEN total_risk_score >= 40 THEN 'Medium' ELSE 'Low' END
              AS risk_level,
         concat_ws(', ',
           CASE WHEN supply_score >= 70 THEN 'high supply fragility'
                WHEN supply_score >= 40 THEN 'moderate supply fragility' END,
           CASE WHEN demand_score >= 70 THEN 'high demand pressure'
                WHEN demand_score >= 40 THEN 'moderate demand pressure' END,
           CASE WHEN recall_score >= 70 THEN 'strong recall signal' WHEN recall_score > 0 THEN 'some recall signal' END
         ) AS phrases
  FROM scores)
"""

RISK_SCORES = f"""
WITH {_SCORES_CTE}
SELECT shortage_group_key, supply_score, demand_score, recall_score, global_shortage_score, price_or_exit_score,
       total_risk_score, risk_level,
       CASE WHEN phrases = '' THEN 'Low current rule-based signal across available features.'
            ELSE 'Rule-based score reflects ' || phrases || '.' END AS risk_explanation
FROM scored
"""

SCORE_KPIS = f"""
WITH {_SCORES_CTE}
SELECT count(*) AS group_count, max(total_risk_score) AS max_total_score, avg(total_risk_score) AS mean_total_score,
       count(*) FILTER (WHERE risk_level = 'High') AS high_count,
       count(*) FILTER (WHERE risk_level = 'Medium') AS medium_count,
       count(*) FILTER (WHERE risk_level = 'Low') AS low_count
FROM scored
"""


_EXPLAINED_CTE = f"""
{_SCORES_CTE},
explained AS (
  SELECT shortage_group_key, supply_score, demand_score, recall_score, global_shortage_score, price_or_exit_score,
         total_risk_score, risk_level,
         CASE WHEN phrases = '' THEN 'Low current rule-based signal across available features.'
              ELSE 'Rule-based score reflects ' || phrases || '.' END AS risk_explanation
  FROM scored),
top AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_risk_score DESC NULLS LAST, shortage_group_key) AS INTEGER)
             AS rank_no, *
    FROM explained)
  WHERE rank_no <= 50),
attrs AS (
  SELECT shortage_group_key, arg_min_null(ingredient_normalized, drug_code) AS ingredient_normalized,
         arg_min_null(atc_code, drug_code) AS atc_code, arg_min_null(manufacturer, drug_code) AS manufacturer
  FROM master GROUP BY shortage_group_key),
with_attrs AS (SELECT e.*, a.ingredient_normalized, a.atc_code, a.manufacturer
               FROM explained e LEFT JOIN attrs a USING (shortage_group_key))
"""

RISK_EXPLANATIONS = f"""
WITH {_EXPLAINED_CTE}
SELECT shortage_group_key, risk_explanation FROM explained
"""

COMPONENT_SCORES = f"""
WITH {_EXPLAINED_CTE}
SELECT c.shortage_group_key, x.supply_score, x.demand_score, x.recall_score,
       (s.active_license_count IS NOT NULL OR s.manufacturer_count IS NOT NULL
        OR s.import_manufacturer_ratio IS NOT NULL OR s.single_supplier_flag IS NOT NULL
        OR s.expiring_license_count IS NOT NULL) AS supply_available,
       c.demand_available,
       (r.recall_count_12m IS NOT NULL OR r.recall_count_24m IS NOT NULL OR r.severe_recall_flag IS NOT NULL
        OR r.latest_recall_date IS NOT NULL OR r.match_confidence IS NOT NULL) AS recall_available
FROM comp c JOIN explained x USING (shortage_group_key)
LEFT JOIN supply s USING (shortage_group_key)
LEFT JOIN recall r USING (shortage_group_key)
"""

WEIGHTED_TOTAL_SCORES = f"""
WITH {_EXPLAINED_CTE}
SELECT shortage_group_key, total_risk_score, risk_level FROM explained
"""

TOP_RISK_GROUPS = f"""
WITH {_EXPLAINED_CTE}
SELECT rank_no, shortage_group_key, total_risk_score, risk_level, supply_score, demand_score, recall_score,
       risk_explanation
FROM top
"""

SCORE_BREAKDOWN = f"""
WITH {_EXPLAINED_CTE}
SELECT shortage_group_key, risk_level, total_risk_score, supply_score, demand_score, recall_score,
       global_shortage_score, risk_explanation
FROM top
"""

EXPLANATION_LOOKUP = f"""
WITH {_EXPLAINED_CTE}
SELECT shortage_group_key, risk_level, total_risk_score, risk_explanation FROM top WHERE rank_no = 1
"""

FILTER_SCORES = f"""
WITH {_EXPLAINED_CTE}
SELECT shortage_group_key, risk_level, total_risk_score, ingredient_normalized, atc_code, manufacturer
FROM with_attrs
WHERE risk_level IN ('High', 'Medium') AND ingredient_normalized = 'PARVACETOL'
"""

FILTER_FACETS = f"""
WITH {_EXPLAINED_CTE},
opts AS (
  SELECT 'ingredient_normalized' AS facet, ingredient_normalized AS option FROM with_attrs
  UNION SELECT 'atc_code', atc_code FROM with_attrs
  UNION SELECT 'manufacturer', manufacturer FROM with_attrs
  UNION SELECT 'risk_level', risk_level FROM with_attrs)
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY option) AS INTEGER) AS position, option
FROM opts WHERE option IS NOT NULL
UNION ALL
SELECT facet, 0, 'All' FROM (VALUES ('ingredient_normalized'), ('atc_code'), ('manufacturer')) f(facet)
"""

INGREDIENT_RISK_ROLLUP = f"""
WITH {_EXPLAINED_CTE},
ing AS (SELECT DISTINCT shortage_group_key, coalesce(ingredient_normalized, 'UNKNOWN') AS ingredient FROM master)
SELECT ingredient, count(DISTINCT shortage_group_key) AS groups, max(total_risk_score) AS max_total_score,
       avg(total_risk_score) AS mean_total_score,
       count(DISTINCT CASE WHEN risk_level = 'High' THEN shortage_group_key END) AS high_groups
FROM explained JOIN ing USING (shortage_group_key)
GROUP BY ingredient
"""

MANUFACTURER_EXPOSURE = f"""
WITH {_SUPPLY_CTE},
m AS (SELECT {_label('manufacturer')} AS mk, shortage_group_key, drug_code FROM master)
SELECT mk AS manufacturer, count(DISTINCT m.shortage_group_key) AS groups,
       count(DISTINCT CASE WHEN s.manufacturer_count = 1 THEN m.shortage_group_key END) AS sole_supplier_groups,
       count(DISTINCT drug_code) AS codes
FROM m LEFT JOIN supply s USING (shortage_group_key)
WHERE mk IS NOT NULL
GROUP BY mk
"""

LICENSE_KEY_COLLISIONS = f"""
WITH {_MASTER_CTE},
{_LICENSE_KEYS_CTE}
SELECT k.license_key, k.key_collisions AS licenses, k.license_no AS winner_license_no,
       (SELECT count(*) FROM master m WHERE m.license_no = k.license_no) AS linked_codes
FROM lk2 k
WHERE k.is_key_winner AND k.key_collisions >= 2
"""

SHARED_ITEM_CLAIM_CODES = f"""
SELECT drug_code FROM (
  SELECT DISTINCT {_blank('drug_code')} AS drug_code FROM benefit_claims WHERE {_blank('drug_code')} IS NOT NULL
  INTERSECT
  SELECT DISTINCT {_blank('drug_code')} AS drug_code FROM benefit_items WHERE {_blank('drug_code')} IS NOT NULL)
ORDER BY drug_code LIMIT 25
"""


def _q(name: str) -> str:
    return '"' + name + '"'


def _source_columns(table: str) -> list[str]:
    return [en for en, _ in HEADERS[table]]


def _long(table: str) -> str:
    """Every non-null cell of a source table as ``(table_name, column_name, value, src_line)``."""
    cols = ", ".join(_q(c) for c in _source_columns(table))
    return (f"SELECT '{table}' AS table_name, column_name, value, src_line "
            f"FROM (UNPIVOT (SELECT src_line, {cols} FROM {table}) ON {cols} INTO NAME column_name VALUE value)")


_SOURCES = ("benefit_items", "drug_licenses", "benefit_claims", "drug_recalls")
_ALL_LONG = "\nUNION ALL\n".join(_long(t) for t in _SOURCES)

PROFILE_MISSING_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"coalesce(count(*) FILTER (WHERE {_q(c)} IS NULL) / nullif(count(*), 0), 0.0) AS missing_ratio FROM {t}"
    for t in _SOURCES for c in _source_columns(t)
)

_SAMPLES_CTE = f"""
cells AS ({_ALL_LONG}),
firsts AS (SELECT table_name, column_name, value, min(src_line) AS first_line
           FROM cells GROUP BY table_name, column_name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY first_line, value) AS ordinal
           FROM firsts)
"""

PROFILE_SAMPLE_VALUES = f"""
WITH {_SAMPLES_CTE}
SELECT table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal, value FROM ranked WHERE ordinal <= 5
"""

DETECT_ID_URL_COLUMNS = f"""
WITH cells AS ({_ALL_LONG}),
firsts AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY src_line) AS rn
           FROM cells WHERE {_blank('value')} IS NOT NULL)
SELECT table_name, column_name FROM firsts WHERE rn <= 100
GROUP BY table_name, column_name HAVING bool_or(contains(lower(value), 'licid='))
"""


def _positions(table: str) -> str:
    return ", ".join(f"('{c}', {i})" for i, c in enumerate(_source_columns(table)))


_OVERLAP_CTE = f"""
lv AS (SELECT DISTINCT column_name AS left_column, {_blank('value')} AS v
       FROM ({_long('benefit_claims')}) WHERE {_blank('value')} IS NOT NULL),
rv AS (SELECT DISTINCT column_name AS right_column, {_blank('value')} AS v
       FROM ({_long('benefit_items')}) WHERE {_blank('value')} IS NOT NULL),
shared AS (SELECT left_column, right_column, count(*) AS n FROM lv JOIN rv USING (v) GROUP BY ALL),
lp AS (SELECT * FROM (VALUES {_positions('benefit_claims')}) t(left_column, left_pos)),
rp AS (SELECT * FROM (VALUES {_positions('benefit_items')}) t(right_column, right_pos)),
matrix AS (SELECT lp.left_column, rp.right_column, coalesce(s.n, 0) AS shared, left_pos, right_pos
           FROM lp CROSS JOIN rp LEFT JOIN shared s
             ON s.left_column = lp.left_column AND s.right_column = rp.right_column)
"""

COLUMN_OVERLAP_MATRIX = f"""
WITH {_OVERLAP_CTE}
SELECT left_column, right_column, shared FROM matrix
"""

BEST_JOIN_PAIR = f"""
WITH {_OVERLAP_CTE}
SELECT left_column, right_column, shared FROM matrix WHERE shared > 0
ORDER BY shared DESC, left_pos, right_pos LIMIT 1
"""

RECALL_LICENSE_KEYS = f"""
WITH toks AS (
  SELECT src_line, t.tok, t.i
  FROM drug_recalls,
       LATERAL (SELECT unnest(parts) AS tok, generate_subscripts(parts, 1) AS i
                FROM (SELECT string_split_regex({_strip('license_numbers')}, '(?:[、,;；]|{WS})+') AS parts)) t),
keyed AS (SELECT src_line, i, {_key('tok')} AS license_key FROM toks)
SELECT src_line, CAST(row_number() OVER (PARTITION BY src_line ORDER BY i) AS INTEGER) AS position, license_key
FROM keyed WHERE license_key IS NOT NULL
"""

RECALL_MONTHLY_TREND = f"""
WITH {_RECALL_CTE}
SELECT CAST(date_trunc('month', recall_date) AS DATE) AS month, count(DISTINCT src_line) AS recalls,
       count(DISTINCT src_line) FILTER (WHERE is_severe) AS severe, count(DISTINCT shortage_group_key) AS groups
FROM mev WHERE recall_date IS NOT NULL GROUP BY ALL
"""

_SHARED_CTE = f"""
shared AS (
  SELECT drug_code FROM (
    SELECT DISTINCT {_blank('drug_code')} AS drug_code FROM benefit_claims WHERE {_blank('drug_code')} IS NOT NULL
    INTERSECT
    SELECT DISTINCT {_blank('drug_code')} AS drug_code FROM benefit_items WHERE {_blank('drug_code')} IS NOT NULL)
  ORDER BY drug_code LIMIT 25)
"""

ROWS_WITH_SELECTED_KEYS = f"""
WITH {_SHARED_CTE}
SELECT 'benefit_claims' AS source, src_line, {_blank('drug_code')} AS drug_code FROM benefit_claims
WHERE {_blank('drug_code')} IN (SELECT drug_code FROM shared)
UNION ALL
SELECT 'benefit_items', src_line, {_blank('drug_code')} FROM benefit_items
WHERE {_blank('drug_code')} IN (SELECT drug_code FROM shared)
"""

PREFERRED_FIRST_SAMPLE = f"""
WITH {_SHARED_CTE}
SELECT src_line, drug_code, preferred FROM (
  SELECT src_line, drug_code, coalesce({_blank('drug_code')} IN (SELECT drug_code FROM shared), false) AS preferred
  FROM benefit_items)
ORDER BY preferred DESC, src_line LIMIT 25
"""


_HARVEST_CTE = f"""
item_cells AS ({_long('benefit_items')}),
firsts AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY src_line) AS rn
           FROM item_cells WHERE {_blank('value')} IS NOT NULL),
link_cols AS (SELECT column_name FROM firsts WHERE rn <= 100
              GROUP BY column_name HAVING bool_or(contains(lower(value), 'licid='))),
ids AS (SELECT license_id, count(*) AS cells
        FROM (SELECT regexp_extract(value, '(?i)licid=([0-9]+)', 1) AS license_id
              FROM item_cells WHERE column_name IN (SELECT column_name FROM link_cols))
        WHERE license_id <> '' GROUP BY license_id),
variants AS (SELECT DISTINCT license_id AS variant, license_id FROM ids
             UNION
             SELECT DISTINCT ltrim(license_id, '0'), license_id FROM ids WHERE ltrim(license_id, '0') <> ''),
lic_text AS (SELECT src_line, license_number,
                    concat_ws(chr(1), {", ".join(_q(c) for c in _source_columns("drug_licenses"))}) AS t
             FROM drug_licenses),
mentioning AS (SELECT l.src_line, any_value(l.license_number) AS license_no,
                      count(DISTINCT v.license_id) AS matched_ids
               FROM lic_text l JOIN variants v ON contains(l.t, v.variant)
               GROUP BY l.src_line)
"""

HARVEST_LICENSE_IDS = f"""
WITH {_HARVEST_CTE}
SELECT license_id, cells FROM ids
"""

ROWS_MENTIONING_IDS = f"""
WITH {_HARVEST_CTE}
SELECT src_line, license_no, matched_ids FROM mentioning
"""

JOINABILITY_AUDIT = f"""
WITH {_RECALL_CTE},
{_HARVEST_CTE},
shared_all AS (
  SELECT DISTINCT {_blank('drug_code')} AS drug_code FROM benefit_claims WHERE {_blank('drug_code')} IS NOT NULL
  INTERSECT
  SELECT DISTINCT {_blank('drug_code')} AS drug_code FROM benefit_items WHERE {_blank('drug_code')} IS NOT NULL),
checks AS (
  SELECT 'shared_codes' AS check_name, (SELECT count(*) FROM shared_all) AS measure, 0 AS floor
  UNION ALL SELECT 'license_ids', (SELECT count(*) FROM ids), 0
  UNION ALL SELECT 'linked_licenses', (SELECT count(*) FROM mentioning), 0
  UNION ALL SELECT 'joinable_recalls', (SELECT count(DISTINCT src_line) FROM matches), 0
  UNION ALL SELECT 'claim_years', (SELECT count(DISTINCT {_num('claim_year')}) FROM benefit_claims), 1)
SELECT check_name, measure, measure > floor AS ok FROM checks
"""


def _at(sql: str, as_of: str) -> str:
    """The same query at another as-of date."""
    return sql.replace("DATE '2026-06-30'", f"DATE '{as_of}'")


SCORE_CHANGE_BETWEEN_DATES = f"""
SELECT b.shortage_group_key, b.total_risk_score AS total_before, a.total_risk_score AS total_after,
       a.total_risk_score - b.total_risk_score AS delta, a.risk_level <> b.risk_level AS level_changed
FROM ({_at(RISK_SCORES, '2025-06-30')}) b JOIN ({RISK_SCORES}) a USING (shortage_group_key)
"""

# The eight quarter ends up to the default as-of date.
HISTORY_DATES = ("2024-09-30", "2024-12-31", "2025-03-31", "2025-06-30",
                 "2025-09-30", "2025-12-31", "2026-03-31", "2026-06-30")

RISK_SCORE_HISTORY = "\nUNION ALL\n".join(
    f"SELECT shortage_group_key, DATE '{d}' AS as_of_date, supply_score, demand_score, recall_score, "
    f"total_risk_score, risk_level FROM ({_at(RISK_SCORES, d)})"
    for d in HISTORY_DATES
)


LICENSE_CANCELLATION_EXPOSURE = f"""
WITH {_SUPPLY_CTE},
canc AS (SELECT src_line AS license_src_line,
                ({_blank('cancel_status')} IS NOT NULL
                 OR coalesce({_slash_date('cancel_date')} <= DATE '2026-06-30', false)) AS is_cancelled
         FROM drug_licenses),
x AS (SELECT a.shortage_group_key, {_label('a.license_no')} AS lic, a.is_active,
             coalesce(c.is_cancelled, false) AS cancelled
      FROM act2 a JOIN master m USING (drug_code)
      LEFT JOIN canc c ON c.license_src_line = m.license_src_line)
SELECT shortage_group_key, count(DISTINCT lic) AS linked_licenses,
       count(DISTINCT CASE WHEN cancelled THEN lic END) AS cancelled_licenses,
       coalesce(count(DISTINCT CASE WHEN cancelled THEN lic END) / nullif(count(DISTINCT lic), 0), 0.0)
         AS cancelled_share,
       count(DISTINCT CASE WHEN cancelled AND is_active THEN lic END) AS active_but_cancelled
FROM x GROUP BY shortage_group_key
"""


TOP_PRODUCT_SHARE = f"""
WITH {_SUPPLY_CTE},
{_CLAIMS_CTE},
joined AS (SELECT c.*, m.shortage_group_key
           FROM claims c JOIN (SELECT DISTINCT drug_code, shortage_group_key FROM master) m USING (drug_code)),
per_code AS (SELECT shortage_group_key, drug_code, sum(qty) AS q FROM joined
             WHERE claim_year = (SELECT max(claim_year) FROM joined) GROUP BY shortage_group_key, drug_code)
SELECT shortage_group_key,
       CASE WHEN sum(q) <> 0 THEN CAST(max(q) AS DOUBLE) / CAST(sum(q) AS DOUBLE) ELSE 0.0 END
         AS demand_share_within_group,
       arg_min(drug_code, (-q, drug_code)) AS top_drug_code
FROM per_code GROUP BY shortage_group_key
"""


def _signal(x: str) -> str:
    return f"(CASE WHEN isfinite({_num(x)}) THEN least(greatest({_num(x)}, 0.0), 100.0) END)"


_SIGNALS_CTE = f"""
{_SCORES_CTE},
feed AS (SELECT f.shortage_group_key, {_signal('global_shortage_score')} AS g, {_signal('price_or_exit_score')} AS p
         FROM (SELECT shortage_group_key, min(drug_code) AS drug_code FROM master GROUP BY shortage_group_key) f
         LEFT JOIN external_signals USING (drug_code)),
blended AS (SELECT c.*, coalesce(g, 0.0) AS global_shortage_score, coalesce(p, 0.0) AS price_or_exit_score,
                   (35.0 * supply_score + CASE WHEN demand_available THEN 25.0 * demand_score ELSE 0.0 END + 20.0 * recall_score
                    + 10.0 * coalesce(g, 0.0) + 10.0 * coalesce(p, 0.0))
                   / (55.0 + CASE WHEN demand_available THEN 25.0 ELSE 0.0 END + CASE WHEN g IS NULL THEN 0.0 ELSE 10.0 END
                      + CASE WHEN p IS NULL THEN 0.0 ELSE 10.0 END) AS total_risk_score
            FROM comp c JOIN feed USING (shortage_group_key))
"""

EXTERNAL_SIGNAL_IMPACT = f"""
WITH {_SIGNALS_CTE}
SELECT shortage_group_key, b.global_shortage_score, b.price_or_exit_score, s.total_risk_score AS total_before,
       b.total_risk_score AS total_after, s.risk_level AS level_before,
       CASE WHEN b.total_risk_score >= 70 THEN 'High' WHEN b.total_risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS level_after
FROM blended b JOIN scored s USING (shortage_group_key)
"""

HIGH_RISK_ALTERNATIVES = f"""
WITH {_SCORES_CTE},
grp AS (SELECT s.shortage_group_key, a.atc_code, s.total_risk_score, s.risk_level, u.active_license_count, coalesce(CAST(t.total AS DOUBLE), 0) AS qty
        FROM scored s JOIN (SELECT shortage_group_key, arg_min_null(atc_code, drug_code) AS atc_code FROM master GROUP BY shortage_group_key) a
          USING (shortage_group_key) LEFT JOIN supply u USING (shortage_group_key) LEFT JOIN tot t USING (shortage_group_key))
SELECT h.shortage_group_key, h.atc_code, h.total_risk_score, h.qty AS demand_qty, count(o.shortage_group_key) AS alternatives,
       coalesce(sum(o.qty), 0) AS alternative_qty, CASE WHEN sum(o.qty) <> 0 THEN h.qty / sum(o.qty) END AS extra_load
FROM grp h LEFT JOIN grp o ON o.atc_code = h.atc_code AND o.shortage_group_key <> h.shortage_group_key
                           AND o.risk_level <> 'High' AND o.active_license_count >= 1
WHERE h.risk_level = 'High' GROUP BY h.shortage_group_key, h.atc_code, h.total_risk_score, h.qty
"""

EXTERNAL_SIGNAL_SCORES = f"""
WITH {_SIGNALS_CTE},
phrased AS (
  SELECT *, concat_ws(', ',
           CASE WHEN supply_score >= 70 THEN 'high supply fragility'
                WHEN supply_score >= 40 THEN 'moderate supply fragility' END,
           CASE WHEN demand_score >= 70 THEN 'high demand pressure'
                WHEN demand_score >= 40 THEN 'moderate demand pressure' END,
           CASE WHEN recall_score >= 70 THEN 'strong recall signal' WHEN recall_score > 0 THEN 'some recall signal' END,
           CASE WHEN global_shortage_score > 0 THEN 'global shortage signal' END,
           CASE WHEN price_or_exit_score > 0 THEN 'price or market-exit signal' END) AS phrases
  FROM blended)
SELECT shortage_group_key, supply_score, demand_score, recall_score, global_shortage_score,
       price_or_exit_score, total_risk_score,
       CASE WHEN total_risk_score >= 70 THEN 'High' WHEN total_risk_score >= 40 THEN 'Medium' ELSE 'Low' END
         AS risk_level,
       CASE WHEN phrases = '' THEN 'Low current rule-based signal across available features.'
            ELSE 'Rule-based score reflects ' || phrases || '.' END AS risk_explanation
FROM phrased
"""

LISTING_PRICE_CHANGES = f"""
WITH {_MASTER_CTE},
day AS (SELECT unnest(['before', 'now']) AS name, unnest([1140630, 1150630]) AS d),
chosen AS (SELECT DISTINCT ON (drug_code, name) drug_code, name, {_num('price')} AS price
           FROM ver JOIN day ON vf <= d AND vt >= d ORDER BY drug_code, name, vf DESC, src_line),
code AS (SELECT shortage_group_key, b.drug_code IS NOT NULL AS was, n.drug_code IS NOT NULL AS is_now, b.price AS p0, n.price AS p1
         FROM master m LEFT JOIN (SELECT * FROM chosen WHERE name = 'before') b USING (drug_code)
                       LEFT JOIN (SELECT * FROM chosen WHERE name = 'now') n USING (drug_code))
SELECT shortage_group_key, count_if(was) AS listed_before, count_if(is_now) AS listed_now, count_if(was AND NOT is_now) AS exited_codes,
       count_if(is_now AND NOT was) AS entered_codes, count(*) FILTER (WHERE was AND is_now AND p1 < p0) AS price_cuts,
       avg((p1 - p0) / p0) FILTER (WHERE was AND is_now AND p0 > 0) AS mean_price_change
FROM code GROUP BY shortage_group_key
"""

RECALL_SUPPLY_GAP = f"""
WITH {_SUPPLY_CTE},
{_CLAIMS_CTE},
{_RECALL_ONLY},
recent AS (SELECT * FROM rec WHERE recall_date BETWEEN CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE) AND DATE '2026-06-30'),
hit AS (SELECT drug_code FROM master WHERE {_key('license_no')} IN (SELECT unnest(keys) FROM recent)
        UNION
        SELECT drug_code FROM master WHERE {_match_name('product_name')} IN (SELECT match_name FROM recent WHERE coalesce(len(keys), 0) = 0)),
used AS (SELECT drug_code, CAST(sum(qty) AS DOUBLE) AS qty FROM claims
         WHERE claim_year = (SELECT max(claim_year) FROM claims JOIN master USING (drug_code)) GROUP BY drug_code),
code AS (SELECT a.shortage_group_key, {_label('manufacturer')} AS maker, coalesce(qty, 0) AS qty,
                a.drug_code IN (SELECT drug_code FROM hit) AS is_hit, is_active
         FROM act2 a LEFT JOIN used USING (drug_code))
SELECT shortage_group_key, count_if(is_hit) AS hit_codes, sum(CASE WHEN is_hit THEN qty ELSE 0 END) AS hit_qty,
       CASE WHEN sum(qty) <> 0 THEN sum(CASE WHEN is_hit THEN qty ELSE 0 END) / sum(qty) ELSE 0 END AS hit_share,
       count_if(is_active AND NOT is_hit) AS left_codes, count(DISTINCT CASE WHEN is_active AND NOT is_hit THEN maker END) AS left_manufacturers,
       count_if(is_active AND NOT is_hit) = 0 AS no_alternative
FROM code GROUP BY shortage_group_key HAVING count_if(is_hit) > 0
"""

# Every calendar day of the reimbursement periods, with the codes listed on it and their prices.
_DAYS_CTE = f"""
{_MASTER_CTE},
day AS (SELECT CAST(d AS DATE) AS d, (year(d) - 1911) * 10000 + month(d) * 100 + day(d) AS n
        FROM range(DATE '2005-01-01', DATE '2050-01-01', INTERVAL 1 DAY) r(d)),
listed AS (SELECT DISTINCT ON (drug_code, n) drug_code, d, n, {_num('price')} AS price
           FROM ver JOIN day ON vf <= n AND vt >= n ORDER BY drug_code, n, vf DESC, src_line)
"""

REIMBURSEMENT_GAPS = f"""
WITH {_DAYS_CTE},
seen AS (SELECT DISTINCT shortage_group_key, d FROM listed JOIN master USING (drug_code)),
step AS (SELECT shortage_group_key, d, lag(d) OVER (PARTITION BY shortage_group_key ORDER BY d) AS p FROM seen)
SELECT shortage_group_key, p + 1 AS gap_start, d - 1 AS gap_end, d - p - 1 AS days FROM step WHERE d - p > 1
"""

ANNUAL_SPEND = f"""
WITH {_DAYS_CTE},
{_CLAIMS_CTE},
priced AS (SELECT drug_code, year(d) - 1911 AS claim_year, avg(price) AS price FROM listed WHERE price IS NOT NULL GROUP BY ALL)
SELECT shortage_group_key, claim_year, CAST(sum(qty) AS DOUBLE) AS claim_qty, sum(coalesce(CAST(qty AS DOUBLE) * price, 0)) AS spend,
       sum(CASE WHEN price IS NULL THEN CAST(qty AS DOUBLE) ELSE 0 END) AS unpriced_qty
FROM claims JOIN master USING (drug_code) LEFT JOIN priced USING (drug_code, claim_year) GROUP BY ALL
"""

# Tables cut to what was known a year before; what followed is read from the whole tables.
RISK_SCORE_BACKTEST = f"""
WITH benefit_claims AS (SELECT * FROM main.benefit_claims WHERE {_num('claim_year')} < 114),
drug_recalls AS (SELECT * FROM main.drug_recalls WHERE {_notice_date('notice_date')} <= DATE '2025-06-30'),
scored AS ({_at(RISK_SCORES, '2025-06-30')}),
later AS ({f"WITH {_RECALL_CTE} SELECT * FROM mev".replace("FROM drug_recalls", "FROM main.drug_recalls")}),
outcome AS (SELECT shortage_group_key, bool_or(is_severe) AS severe FROM later
            WHERE recall_date > DATE '2025-06-30' AND recall_date <= DATE '2026-06-30' GROUP BY shortage_group_key)
SELECT l.risk_level, count(s.risk_level) AS groups, count(o.severe) AS recalled_groups, count_if(o.severe) AS severe_groups,
       CASE WHEN count(s.risk_level) > 0 THEN count(o.severe) / count(s.risk_level) END AS recalled_share
FROM (SELECT unnest(['High', 'Medium', 'Low']) AS risk_level) l LEFT JOIN scored s USING (risk_level)
LEFT JOIN outcome o USING (shortage_group_key) GROUP BY l.risk_level
"""

REFERENCE_SQL = {
    "reimbursement_gaps": REIMBURSEMENT_GAPS,
    "annual_spend": ANNUAL_SPEND,
    "external_signal_impact": EXTERNAL_SIGNAL_IMPACT,
    "high_risk_alternatives": HIGH_RISK_ALTERNATIVES,
    "listing_price_changes": LISTING_PRICE_CHANGES,
    "recall_supply_gap": RECALL_SUPPLY_GAP,
    "risk_score_backtest": RISK_SCORE_BACKTEST,
    "catalog_text": CATALOG_TEXT,
    "strength_forms": STRENGTH_FORMS,
    "supplier_labels": SUPPLIER_LABELS,
    "license_keys": LICENSE_KEYS,
    "item_license_keys": ITEM_LICENSE_KEYS,
    "latest_item_versions": LATEST_ITEM_VERSIONS,
    "product_master": PRODUCT_MASTER,
    "item_license_link": ITEM_LICENSE_LINK,
    "master_match_audit": MASTER_MATCH_AUDIT,
    "license_activity": LICENSE_ACTIVITY,
    "group_license_counts": GROUP_LICENSE_COUNTS,
    "supplier_concentration": SUPPLIER_CONCENTRATION,
    "import_dependence": IMPORT_DEPENDENCE,
    "supply_features": SUPPLY_FEATURES,
    "claims_clean": CLAIMS_CLEAN,
    "annual_group_demand": ANNUAL_GROUP_DEMAND,
    "claim_year_coverage": CLAIM_YEAR_COVERAGE,
    "demand_percentile": DEMAND_PERCENTILE,
    "demand_trend": DEMAND_TREND,
    "demand_features": DEMAND_FEATURES,
    "recall_events_clean": RECALL_EVENTS_CLEAN,
    "recall_match_names": RECALL_MATCH_NAMES,
    "recall_matches": RECALL_MATCHES,
    "trailing_recall_counts": TRAILING_RECALL_COUNTS,
    "recall_history": RECALL_HISTORY,
    "recall_features": RECALL_FEATURES,
    "recall_match_coverage": RECALL_MATCH_COVERAGE,
    "risk_scores": RISK_SCORES,
    "score_kpis": SCORE_KPIS,
    "shared_item_claim_codes": SHARED_ITEM_CLAIM_CODES,
    "risk_explanations": RISK_EXPLANATIONS,
    "component_scores": COMPONENT_SCORES,
    "weighted_total_scores": WEIGHTED_TOTAL_SCORES,
    "top_risk_groups": TOP_RISK_GROUPS,
    "score_breakdown": SCORE_BREAKDOWN,
    "explanation_lookup": EXPLANATION_LOOKUP,
    "filter_scores": FILTER_SCORES,
    "filter_facets": FILTER_FACETS,
    "ingredient_risk_rollup": INGREDIENT_RISK_ROLLUP,
    "manufacturer_exposure": MANUFACTURER_EXPOSURE,
    "license_key_collisions": LICENSE_KEY_COLLISIONS,
    "profile_missing_values": PROFILE_MISSING_VALUES,
    "profile_sample_values": PROFILE_SAMPLE_VALUES,
    "detect_id_url_columns": DETECT_ID_URL_COLUMNS,
    "column_overlap_matrix": COLUMN_OVERLAP_MATRIX,
    "best_join_pair": BEST_JOIN_PAIR,
    "recall_license_keys": RECALL_LICENSE_KEYS,
    "recall_monthly_trend": RECALL_MONTHLY_TREND,
    "rows_with_selected_keys": ROWS_WITH_SELECTED_KEYS,
    "preferred_first_sample": PREFERRED_FIRST_SAMPLE,
    "harvest_license_ids": HARVEST_LICENSE_IDS,
    "rows_mentioning_ids": ROWS_MENTIONING_IDS,
    "joinability_audit": JOINABILITY_AUDIT,
    "score_change_between_dates": SCORE_CHANGE_BETWEEN_DATES,
    "risk_score_history": RISK_SCORE_HISTORY,
    "license_cancellation_exposure": LICENSE_CANCELLATION_EXPOSURE,
    "top_product_share": TOP_PRODUCT_SHARE,
    "external_signal_scores": EXTERNAL_SIGNAL_SCORES,
}
