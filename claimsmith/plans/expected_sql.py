"""Expected results stated as SQL (DuckDB dialect), one statement per query.

Written independently of the Spark code, over the raw tables registered as views
under their own names (beneficiary_summary, inpatient_claims, carrier_claims,
icd9_codes). Tests compare each Spark query with the SQL of the same name. Ties
among a patient's latest snapshots are broken like the Spark code: by the greatest
remaining columns, NULL lowest.
"""

from __future__ import annotations

_DATE_OK = ("({c} IS NULL OR (regexp_full_match({c}, '[0-9]{{8}}') "
            "AND try_strptime({c}, '%Y%m%d') IS NOT NULL))")
_AMT_OK = "({c} IS NULL OR regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') OR {c} = 'NaN')"
_INT_OK = "({c} IS NULL OR regexp_full_match({c}, '[0-9]+'))"


def _ok(kind: str, col: str) -> str:
    return {"date": _DATE_OK, "amount": _AMT_OK, "integer": _INT_OK}[kind].format(c=col)


def _date(col: str) -> str:
    return f"CAST(try_strptime({col}, '%Y%m%d') AS DATE)"


def _amt(col: str) -> str:
    return f"coalesce(TRY_CAST({col} AS DOUBLE), 0.0)"


_BENE_OK = " AND ".join(_ok(k, c) for c, k in [("bene_birth_dt", "date"),
                                                ("bene_death_dt", "date")])
_INP_OK = " AND ".join(_ok(k, c) for c, k in [
    ("clm_from_dt", "date"), ("clm_thru_dt", "date"), ("clm_admsn_dt", "date"),
    ("nch_bene_dschrg_dt", "date"), ("clm_pmt_amt", "amount"),
    ("nch_prmry_pyr_clm_pd_amt", "amount"), ("nch_bene_ip_ddctbl_amt", "amount"),
    ("nch_bene_pta_coinsrnc_lblty_am", "amount"), ("nch_bene_blood_ddctbl_lblty_am", "amount"),
    ("clm_utlztn_day_cnt", "integer"), ("at_physn_npi", "integer"), ("op_physn_npi", "integer")])
_CAR_OK = " AND ".join(_ok(k, c) for c, k in [
    ("clm_from_dt", "date"), ("clm_thru_dt", "date"), ("prf_physn_npi_1", "integer"),
    ("line_nch_pmt_amt_1", "amount"), ("line_bene_ptb_ddctbl_amt_1", "amount"),
    ("line_coinsrnc_amt_1", "amount"), ("line_bene_prmry_pyr_pd_amt_1", "amount"),
    ("line_alowd_chrg_amt_1", "amount")])

# Staged models and the fact, as a chain of CTEs every query below starts from.
STAGED_CTES = f"""
WITH stg_beneficiary_year AS (
    SELECT desynpuf_id AS patient_id,
           {_date('bene_birth_dt')} AS birth_date,
           {_date('bene_death_dt')} AS death_date,
           CASE WHEN TRY_CAST(bene_sex_ident_cd AS BIGINT) = 1 THEN 'Male'
                WHEN TRY_CAST(bene_sex_ident_cd AS BIGINT) = 2 THEN 'Female'
                ELSE 'Unknown' END AS gender,
           CASE WHEN bene_death_dt IS NOT NULL THEN 'Deceased' ELSE 'Alive' END AS vital_status,
           CAST(TRY_CAST(sp_state_code AS BIGINT) AS VARCHAR) AS state_code,
           CAST(file_year AS VARCHAR) AS snapshot_year
    FROM beneficiary_summary
    WHERE desynpuf_id IS NOT NULL AND {_BENE_OK}
),
stg_beneficiaries AS (
    SELECT patient_id, birth_date, death_date, gender, vital_status, state_code, snapshot_year
    FROM (SELECT *, row_number() OVER (
              PARTITION BY patient_id
              ORDER BY snapshot_year DESC, birth_date DESC NULLS LAST,
                       death_date DESC NULLS LAST, gender DESC NULLS LAST,
                       vital_status DESC NULLS LAST, state_code DESC NULLS LAST) AS rn
          FROM stg_beneficiary_year)
    WHERE rn = 1
),
stg_inpatient AS (
    SELECT desynpuf_id AS patient_id, clm_id AS claim_id, prvdr_num AS provider_institution_id,
           segment,
           {_date('clm_from_dt')} AS claims_start_date,
           {_date('clm_thru_dt')} AS claims_end_date,
           {_date('clm_admsn_dt')} AS admission_date,
           {_date('nch_bene_dschrg_dt')} AS discharge_date,
           clm_drg_cd AS drg_code, icd9_dgns_cd_1 AS primary_diagnosis_code,
           icd9_prcdr_cd_1 AS primary_procedure_code,
           TRY_CAST(at_physn_npi AS BIGINT) AS attending_physician_npi,
           TRY_CAST(op_physn_npi AS BIGINT) AS operating_physician_npi,
           {_amt('clm_pmt_amt')} AS program_payment_amt,
           {_amt('nch_prmry_pyr_clm_pd_amt')} AS primary_payer_paid_amt,
           {_amt('nch_bene_ip_ddctbl_amt')} AS inpatient_deductible_amt,
           {_amt('nch_bene_pta_coinsrnc_lblty_am')} AS patient_coinsurance_amt,
           {_amt('nch_bene_blood_ddctbl_lblty_am')} AS blood_deductible_amt,
           {_amt('nch_bene_ip_ddctbl_amt')} + {_amt('nch_bene_pta_coinsrnc_lblty_am')}
               + {_amt('nch_bene_blood_ddctbl_lblty_am')} AS total_patient_cost,
           TRY_CAST(clm_utlztn_day_cnt AS BIGINT) AS length_of_stay_days,
           landed_at
    FROM inpatient_claims
    WHERE desynpuf_id IS NOT NULL AND clm_id IS NOT NULL AND {_INP_OK}
),
stg_carrier AS (
    SELECT desynpuf_id AS patient_id, clm_id AS claim_id, '1' AS segment,
           {_date('clm_from_dt')} AS claims_start_date,
           {_date('clm_thru_dt')} AS claims_end_date,
           icd9_dgns_cd_1 AS primary_diagnosis_code, hcpcs_cd_1 AS primary_procedure_code,
           TRY_CAST(prf_physn_npi_1 AS BIGINT) AS provider_physician_npi,
           {_amt('line_nch_pmt_amt_1')} AS program_payment_amt,
           {_amt('line_bene_ptb_ddctbl_amt_1')} AS patient_deductible_amt,
           {_amt('line_coinsrnc_amt_1')} AS patient_coinsurance_amt,
           {_amt('line_bene_prmry_pyr_pd_amt_1')} AS primary_payer_paid_amt,
           {_amt('line_alowd_chrg_amt_1')} AS allowed_charge_amt,
           {_amt('line_bene_ptb_ddctbl_amt_1')} + {_amt('line_coinsrnc_amt_1')}
               AS total_patient_cost,
           file_part AS snapshot_batch,
           landed_at
    FROM carrier_claims
    WHERE desynpuf_id IS NOT NULL AND clm_id IS NOT NULL AND {_CAR_OK}
),
unioned AS (
    SELECT patient_id, claim_id, segment, claims_start_date, claims_end_date,
           program_payment_amt, total_patient_cost, primary_diagnosis_code,
           'Inpatient' AS claim_category, length_of_stay_days, landed_at
    FROM stg_inpatient
    UNION ALL
    SELECT patient_id, claim_id, segment, claims_start_date, claims_end_date,
           program_payment_amt, total_patient_cost, primary_diagnosis_code,
           'Carrier' AS claim_category, CAST(0 AS BIGINT) AS length_of_stay_days, landed_at
    FROM stg_carrier
),
fact_landed AS (
    SELECT md5(concat_ws('-', coalesce(c.claim_id, '_dbt_utils_surrogate_key_null_'),
                              coalesce(c.claim_category, '_dbt_utils_surrogate_key_null_'),
                              coalesce(c.segment, '_dbt_utils_surrogate_key_null_')))
               AS medical_claim_pk,
           c.patient_id, c.claim_id, c.segment, c.claims_start_date, c.claims_end_date,
           c.program_payment_amt, c.total_patient_cost, c.primary_diagnosis_code,
           c.claim_category, c.length_of_stay_days,
           CAST(year(c.claims_start_date) - year(p.birth_date) AS BIGINT) AS patient_age_at_claim,
           c.program_payment_amt + c.total_patient_cost AS total_gross_claim_amt,
           d.description AS primary_diagnosis_description,
           p.birth_date, p.gender, p.state_code, c.landed_at
    FROM unioned c
    LEFT JOIN stg_beneficiaries p ON c.patient_id = p.patient_id
    LEFT JOIN icd9_codes d ON c.primary_diagnosis_code = d.icd9_code
    WHERE c.claims_start_date BETWEEN DATE '2008-01-01' AND DATE '2010-12-31'
),
fact AS (
    SELECT * EXCLUDE (landed_at) FROM fact_landed
)
"""

FACT_SQL = STAGED_CTES + "SELECT * FROM fact"

STAGE_BENEFICIARY_YEAR_SQL = STAGED_CTES + "SELECT * FROM stg_beneficiary_year"
STAGE_BENEFICIARIES_SQL = STAGED_CTES + "SELECT * FROM stg_beneficiaries"
STAGE_INPATIENT_SQL = STAGED_CTES + "SELECT * EXCLUDE (landed_at) FROM stg_inpatient"
STAGE_CARRIER_SQL = STAGED_CTES + "SELECT * EXCLUDE (landed_at) FROM stg_carrier"
STAGE_CARRIER_PART_SQL = (STAGED_CTES
                          + "SELECT * EXCLUDE (landed_at) FROM stg_carrier "
                            "WHERE snapshot_batch = 'A'")
LOAD_DIAGNOSIS_LOOKUP_SQL = "SELECT icd9_code, description FROM icd9_codes"

SPEND_BY_STATE_SQL = STAGED_CTES + """
SELECT state_code, sum(program_payment_amt) AS total_payment, count(*) AS claim_count
FROM fact GROUP BY state_code"""

AVG_PAYMENT_BY_DIAGNOSIS_SQL = STAGED_CTES + """
SELECT primary_diagnosis_code, primary_diagnosis_description,
       sum(program_payment_amt) / count(*) AS avg_payment, count(*) AS claim_count
FROM fact GROUP BY primary_diagnosis_code, primary_diagnosis_description"""

PATIENT_COST_TREND_SQL = STAGED_CTES + """
SELECT CAST(date_trunc('month', claims_start_date) AS DATE) AS period,
       sum(total_patient_cost) AS total_cost, sum(total_patient_cost) / count(*) AS avg_cost,
       count(*) AS claim_count
FROM fact GROUP BY 1"""

COST_BY_AGE_SQL = STAGED_CTES + """
SELECT patient_age_at_claim, count(*) AS claim_count, sum(total_patient_cost) AS total_cost,
       sum(total_patient_cost) / count(*) AS avg_cost, max(total_patient_cost) AS max_cost
FROM fact GROUP BY patient_age_at_claim"""

TOP_DIAGNOSES_SQL = STAGED_CTES + """
, g AS (
    SELECT primary_diagnosis_code, primary_diagnosis_description,
           sum(program_payment_amt) / count(*) AS avg_payment, count(*) AS claim_count
    FROM fact GROUP BY primary_diagnosis_code, primary_diagnosis_description
)
SELECT CAST(row_number() OVER (ORDER BY avg_payment DESC, primary_diagnosis_code ASC NULLS LAST,
                                   primary_diagnosis_description ASC NULLS LAST) AS BIGINT) AS rank,
       primary_diagnosis_code, primary_diagnosis_description, avg_payment, claim_count
FROM g
QUALIFY rank <= 10"""

PATIENT_ANNUAL_SPEND_SQL = STAGED_CTES + """
SELECT patient_id, CAST(year(claims_start_date) AS BIGINT) AS year, count(*) AS claim_count,
       count(*) FILTER (WHERE claim_category = 'Inpatient') AS inpatient_count,
       sum(program_payment_amt) AS total_payment, sum(total_patient_cost) AS total_cost,
       sum(total_gross_claim_amt) AS total_gross
FROM fact GROUP BY 1, 2"""

TOP_PATIENTS_BY_SPEND_SQL = STAGED_CTES + """
, g AS (
    SELECT patient_id, max(state_code) AS state_code, sum(total_gross_claim_amt) AS total_gross,
           count(*) AS claim_count
    FROM fact GROUP BY patient_id
)
SELECT CAST(row_number() OVER (ORDER BY total_gross DESC, patient_id ASC) AS BIGINT) AS rank,
       patient_id, state_code, total_gross, claim_count
FROM g
QUALIFY rank <= 100"""

RUNNING_PATIENT_COST_SQL = STAGED_CTES + """
, d AS (
    SELECT patient_id, claims_start_date, count(*) AS day_claims,
           sum(total_patient_cost) AS day_cost
    FROM fact GROUP BY 1, 2
)
SELECT patient_id, claims_start_date, day_claims, day_cost,
       sum(day_cost) OVER (PARTITION BY patient_id ORDER BY claims_start_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_cost
FROM d"""

STATE_MONTH_OVER_MONTH_SQL = STAGED_CTES + """
, m AS (
    SELECT state_code, CAST(date_trunc('month', claims_start_date) AS DATE) AS month,
           sum(program_payment_amt) AS total_payment
    FROM fact WHERE state_code IS NOT NULL GROUP BY 1, 2
)
SELECT a.state_code, a.month, a.total_payment, b.total_payment AS prev_payment,
       a.total_payment - b.total_payment AS change
FROM m a LEFT JOIN m b
  ON a.state_code = b.state_code AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

_IN_WINDOW = "claims_start_date BETWEEN DATE '2008-01-01' AND DATE '2010-12-31'"

INPATIENT_COST_BY_DRG_SQL = STAGED_CTES + f"""
SELECT drg_code, count(*) AS claim_rows, sum(program_payment_amt) AS total_payment,
       sum(program_payment_amt) / count(*) AS avg_payment, avg(length_of_stay_days) AS avg_stay,
       sum(total_patient_cost) AS total_patient_cost
FROM stg_inpatient WHERE {_IN_WINDOW} GROUP BY drg_code"""

LENGTH_OF_STAY_DISTRIBUTION_SQL = STAGED_CTES + f"""
SELECT length_of_stay_days, count(*) AS claim_rows, sum(program_payment_amt) AS total_payment,
       count(*) / sum(count(*)) OVER () AS share
FROM stg_inpatient WHERE {_IN_WINDOW} GROUP BY length_of_stay_days"""

THIRD_PARTY_PAYMENTS_SQL = STAGED_CTES + f"""
, s AS (
    SELECT 'Inpatient' AS claim_category, claims_start_date, primary_payer_paid_amt,
           program_payment_amt, total_patient_cost FROM stg_inpatient
    UNION ALL
    SELECT 'Carrier', claims_start_date, primary_payer_paid_amt, program_payment_amt,
           total_patient_cost FROM stg_carrier
)
SELECT claim_category, count(*) AS claim_rows,
       count(*) FILTER (WHERE primary_payer_paid_amt > 0) AS rows_with_third_party,
       sum(primary_payer_paid_amt) AS total_third_party,
       sum(program_payment_amt) AS total_payment, sum(total_patient_cost) AS total_patient_cost
FROM s WHERE {_IN_WINDOW} GROUP BY claim_category"""

CLAIMS_PER_PATIENT_HISTOGRAM_SQL = STAGED_CTES + """
, p AS (SELECT patient_id, count(*) AS n FROM fact GROUP BY patient_id)
SELECT n AS claims_per_patient, count(*) AS patient_count, n * count(*) AS rows_total
FROM p GROUP BY n"""

SPEND_ROLLUP_STATE_YEAR_CATEGORY_SQL = STAGED_CTES + """
, f AS (SELECT state_code, CAST(year(claims_start_date) AS BIGINT) AS year, claim_category,
               program_payment_amt, total_gross_claim_amt FROM fact)
SELECT CAST(3 - grouping(state_code) - grouping(year) - grouping(claim_category) AS BIGINT)
           AS level,
       state_code, year, claim_category, sum(program_payment_amt) AS total_payment,
       sum(total_gross_claim_amt) AS total_gross, count(*) AS claim_count
FROM f GROUP BY ROLLUP (state_code, year, claim_category)"""

COST_BY_AGE_BAND_SQL = STAGED_CTES + """
SELECT CAST(floor(patient_age_at_claim / 5) * 5 AS BIGINT) AS band_start,
       count(*) AS claim_count, count(DISTINCT patient_id) AS patient_count,
       sum(total_patient_cost) AS total_cost, sum(program_payment_amt) AS total_payment,
       sum(total_patient_cost) / count(*) AS avg_cost
FROM fact GROUP BY 1"""

MONTHLY_SPEND_BY_CATEGORY_SQL = STAGED_CTES + """
SELECT CAST(date_trunc('month', claims_start_date) AS DATE) AS month, claim_category,
       sum(program_payment_amt) AS total_payment, sum(total_gross_claim_amt) AS total_gross,
       count(*) AS claim_count, count(DISTINCT patient_id) AS patient_count
FROM fact GROUP BY 1, 2"""

SPEND_BY_GENDER_SQL = STAGED_CTES + """
SELECT gender, count(*) AS claim_count, count(DISTINCT patient_id) AS patient_count,
       sum(program_payment_amt) AS total_payment, sum(total_patient_cost) AS total_cost
FROM fact GROUP BY gender"""

BUILD_PROVIDER_DIM_SQL = STAGED_CTES + """
, n AS (
    SELECT attending_physician_npi AS npi FROM stg_inpatient
    UNION SELECT operating_physician_npi FROM stg_inpatient
    UNION SELECT provider_physician_npi FROM stg_carrier
)
SELECT md5(CAST(npi AS VARCHAR)) AS provider_key, npi AS provider_npi
FROM n WHERE npi IS NOT NULL"""

CHECK_UNIQUE_CLAIM_KEY_SQL = STAGED_CTES + """
SELECT medical_claim_pk, count(*) AS n_rows FROM fact
WHERE medical_claim_pk IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_CLAIM_KEY_NOT_NULL_SQL = STAGED_CTES + "SELECT * FROM fact WHERE medical_claim_pk IS NULL"

CHECK_PAYMENT_RANGE_SQL = STAGED_CTES + """
SELECT medical_claim_pk, claim_id, claim_category, segment, program_payment_amt FROM fact
WHERE program_payment_amt < -10000.0 OR isnan(program_payment_amt)"""

CHECK_FACT_QUALITY_SQL = STAGED_CTES + """
, c AS (
    SELECT 'unique_medical_claim_pk' AS check_name,
           (SELECT count(*) FROM (SELECT medical_claim_pk FROM fact
                                  WHERE medical_claim_pk IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'not_null_medical_claim_pk',
           (SELECT count(*) FROM fact WHERE medical_claim_pk IS NULL)
    UNION ALL
    SELECT 'accepted_range_program_payment_amt',
           (SELECT count(*) FROM fact
            WHERE program_payment_amt < -10000.0 OR isnan(program_payment_amt))
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c"""

CLAIMS_IN_DATE_RANGE_SQL = STAGED_CTES + """
SELECT * FROM fact WHERE claims_start_date BETWEEN DATE '2009-01-01' AND DATE '2009-03-31'"""

CARRIER_CLAIMS_IN_BOTH_FILES_SQL = STAGED_CTES + """
SELECT claim_id,
       count(*) FILTER (WHERE snapshot_batch = 'A') AS rows_a,
       count(*) FILTER (WHERE snapshot_batch = 'B') AS rows_b,
       count(DISTINCT (patient_id, segment, claims_start_date, claims_end_date,
                       primary_diagnosis_code, primary_procedure_code, provider_physician_npi,
                       program_payment_amt, patient_deductible_amt, patient_coinsurance_amt,
                       primary_payer_paid_amt, allowed_charge_amt, total_patient_cost)) = 1
           AS same_content
FROM stg_carrier GROUP BY claim_id
HAVING count(*) FILTER (WHERE snapshot_batch = 'A') > 0
   AND count(*) FILTER (WHERE snapshot_batch = 'B') > 0"""

CLAIMS_AFTER_DEATH_SQL = STAGED_CTES + """
SELECT f.medical_claim_pk, f.patient_id, f.claims_start_date, p.death_date,
       CAST(f.claims_start_date - p.death_date AS BIGINT) AS days_after_death
FROM fact f JOIN stg_beneficiaries p ON f.patient_id = p.patient_id
WHERE p.death_date IS NOT NULL AND f.claims_start_date > p.death_date"""

CLAIMS_WITHOUT_PATIENT_SQL = STAGED_CTES + """
SELECT claim_category, count(*) AS orphan_rows, count(DISTINCT patient_id) AS orphan_patients,
       sum(program_payment_amt) AS orphan_payment
FROM fact f WHERE NOT EXISTS (SELECT 1 FROM stg_beneficiaries p WHERE p.patient_id = f.patient_id)
GROUP BY claim_category"""

UNMATCHED_DIAGNOSIS_CODES_SQL = STAGED_CTES + """
SELECT primary_diagnosis_code, count(*) AS claim_rows, sum(program_payment_amt) AS total_payment
FROM fact WHERE primary_diagnosis_description IS NULL GROUP BY 1"""

LOOKUP_CODE_REPEATS_SQL = """
SELECT icd9_code, count(*) AS n_rows, count(DISTINCT description) AS n_descriptions
FROM icd9_codes GROUP BY icd9_code HAVING count(*) > 1"""

RECONCILE_FACT_WITH_STAGING_SQL = STAGED_CTES + f"""
, s AS (
    SELECT 'Inpatient' AS claim_category, count(*) AS staged_rows,
           sum(program_payment_amt) AS staged_payment
    FROM stg_inpatient WHERE {_IN_WINDOW}
    UNION ALL
    SELECT 'Carrier', count(*), sum(program_payment_amt) FROM stg_carrier WHERE {_IN_WINDOW}
),
f AS (
    SELECT claim_category, count(*) AS fact_rows, sum(program_payment_amt) AS fact_payment
    FROM fact GROUP BY 1
)
SELECT s.claim_category, s.staged_rows, s.staged_payment, coalesce(f.fact_rows, 0) AS fact_rows,
       f.fact_payment, coalesce(f.fact_rows, 0) - s.staged_rows AS extra_rows
FROM s LEFT JOIN f USING (claim_category)"""

FACT_DATES_MISSING_FROM_CALENDAR_SQL = STAGED_CTES + """
SELECT claims_start_date, count(*) AS claim_rows FROM fact
WHERE claims_start_date < DATE '2008-01-01' OR claims_start_date >= DATE '2010-12-31'
GROUP BY 1"""

CLAIM_DATES_OUT_OF_ORDER_SQL = STAGED_CTES + """
SELECT 'Inpatient' AS claim_category, claim_id, segment, claims_start_date, claims_end_date,
       'end_before_start' AS problem
FROM stg_inpatient WHERE claims_end_date < claims_start_date
UNION ALL
SELECT 'Inpatient', claim_id, segment, claims_start_date, claims_end_date,
       'discharge_before_admission'
FROM stg_inpatient WHERE discharge_date < admission_date
UNION ALL
SELECT 'Carrier', claim_id, segment, claims_start_date, claims_end_date, 'end_before_start'
FROM stg_carrier WHERE claims_end_date < claims_start_date"""

LATE_LANDED_CLAIMS_SQL = STAGED_CTES + """
, s AS (
    SELECT 'Inpatient' AS claim_category, claims_start_date, program_payment_amt, landed_at
    FROM stg_inpatient
    UNION ALL
    SELECT 'Carrier', claims_start_date, program_payment_amt, landed_at FROM stg_carrier
),
l AS (
    SELECT claim_category, program_payment_amt,
           CAST(date_trunc('month', CAST(timezone('UTC', landed_at) AS DATE)) AS DATE)
               AS landed_month,
           CAST(CAST(timezone('UTC', landed_at) AS DATE) - claims_start_date AS BIGINT) AS lag
    FROM s WHERE claims_start_date IS NOT NULL
)
SELECT claim_category, landed_month, count(*) AS claim_rows,
       count(*) FILTER (WHERE lag >= 365) AS late_rows,
       coalesce(sum(program_payment_amt) FILTER (WHERE lag >= 365), 0.0) AS late_payment,
       max(lag) AS max_lag
FROM l GROUP BY 1, 2"""

CLAIMS_WITH_SNAPSHOT_DEMOGRAPHICS_SQL = STAGED_CTES + """
, y AS (
    SELECT * FROM (SELECT *, row_number() OVER (
              PARTITION BY patient_id, snapshot_year
              ORDER BY birth_date DESC NULLS LAST, death_date DESC NULLS LAST,
                       gender DESC NULLS LAST, vital_status DESC NULLS LAST,
                       state_code DESC NULLS LAST) AS rn
          FROM stg_beneficiary_year) WHERE rn = 1
)
SELECT f.medical_claim_pk, f.patient_id, f.claims_start_date, f.state_code AS latest_state_code,
       y.state_code AS snapshot_state_code, y.gender AS snapshot_gender,
       coalesce(f.state_code IS NOT NULL AND y.state_code IS NOT NULL
                AND f.state_code <> y.state_code, false) AS moved
FROM fact f LEFT JOIN y
  ON f.patient_id = y.patient_id AND CAST(year(f.claims_start_date) AS VARCHAR) = y.snapshot_year"""

PROVIDER_CLAIM_ACTIVITY_SQL = STAGED_CTES + """
, r AS (
    SELECT attending_physician_npi AS provider_npi, 'attending' AS role, patient_id,
           program_payment_amt FROM stg_inpatient
    UNION ALL
    SELECT operating_physician_npi, 'operating', patient_id, program_payment_amt
    FROM stg_inpatient
    UNION ALL
    SELECT provider_physician_npi, 'performing', patient_id, program_payment_amt
    FROM stg_carrier
)
SELECT provider_npi, role, md5(CAST(provider_npi AS VARCHAR)) AS provider_key,
       count(*) AS claim_rows, count(DISTINCT patient_id) AS patient_count,
       sum(program_payment_amt) AS total_payment
FROM r WHERE provider_npi IS NOT NULL GROUP BY 1, 2"""

BENEFICIARY_STATE_CHANGES_SQL = STAGED_CTES + """
, s AS (SELECT DISTINCT patient_id, snapshot_year, state_code FROM stg_beneficiary_year
        WHERE state_code IS NOT NULL),
y AS (SELECT patient_id, snapshot_year,
             lead(snapshot_year) OVER (PARTITION BY patient_id ORDER BY snapshot_year) AS next_year
      FROM (SELECT DISTINCT patient_id, snapshot_year FROM s))
SELECT DISTINCT y.patient_id, y.snapshot_year AS from_year, y.next_year AS to_year,
       a.state_code AS from_state, b.state_code AS to_state
FROM y JOIN s a ON a.patient_id = y.patient_id AND a.snapshot_year = y.snapshot_year
       JOIN s b ON b.patient_id = y.patient_id AND b.snapshot_year = y.next_year
WHERE a.state_code <> b.state_code"""

_CHECKS = {
    "beneficiary": [("bene_birth_dt", "date"), ("bene_death_dt", "date")],
    "inpatient": [
        ("clm_from_dt", "date"), ("clm_thru_dt", "date"), ("clm_admsn_dt", "date"),
        ("nch_bene_dschrg_dt", "date"), ("clm_pmt_amt", "amount"),
        ("nch_prmry_pyr_clm_pd_amt", "amount"), ("nch_bene_ip_ddctbl_amt", "amount"),
        ("nch_bene_pta_coinsrnc_lblty_am", "amount"),
        ("nch_bene_blood_ddctbl_lblty_am", "amount"), ("clm_utlztn_day_cnt", "integer"),
        ("at_physn_npi", "integer"), ("op_physn_npi", "integer")],
    "carrier": [
        ("clm_from_dt", "date"), ("clm_thru_dt", "date"), ("prf_physn_npi_1", "integer"),
        ("line_nch_pmt_amt_1", "amount"), ("line_bene_ptb_ddctbl_amt_1", "amount"),
        ("line_coinsrnc_amt_1", "amount"), ("line_bene_prmry_pyr_pd_amt_1", "amount"),
        ("line_alowd_chrg_amt_1", "amount")],
}
_TABLES = {"beneficiary": "beneficiary_summary", "inpatient": "inpatient_claims",
           "carrier": "carrier_claims"}
_REASON = {"date": "bad_date", "amount": "bad_amount", "integer": "bad_integer"}


def _validate_sql() -> str:
    parts = []
    for source, checks in _CHECKS.items():
        table = _TABLES[source]
        claim = "NULL::VARCHAR" if source == "beneficiary" else "clm_id"
        keys = ("desynpuf_id IS NOT NULL" if source == "beneficiary"
                else "desynpuf_id IS NOT NULL AND clm_id IS NOT NULL")
        for col, kind in checks:
            parts.append(
                f"SELECT '{source}' AS source, desynpuf_id AS patient_id, {claim} AS claim_id, "
                f"'{col}' AS field, {col} AS raw_value, '{_REASON[kind]}' AS reason "
                f"FROM {table} WHERE {keys} AND NOT {_ok(kind, col)}")
    return "\nUNION ALL\n".join(parts)


VALIDATE_RAW_CLAIMS_SQL = _validate_sql()

_LINE_AMOUNTS = [("line_nch_pmt_amt", "payment_amt"),
                 ("line_bene_ptb_ddctbl_amt", "deductible_amt"),
                 ("line_coinsrnc_amt", "coinsurance_amt"),
                 ("line_bene_prmry_pyr_pd_amt", "primary_payer_paid_amt"),
                 ("line_alowd_chrg_amt", "allowed_charge_amt")]
_LINE_FIELDS = ["prf_physn_npi", "tax_num", "hcpcs_cd", "line_nch_pmt_amt",
                "line_bene_ptb_ddctbl_amt", "line_bene_prmry_pyr_pd_amt", "line_coinsrnc_amt",
                "line_alowd_chrg_amt", "line_prcsg_ind_cd", "line_icd9_dgns_cd"]


def _line_items_sql() -> str:
    parts = []
    for n in (1, 2, 3):
        present = " OR ".join(f"{f}_{n} IS NOT NULL" for f in _LINE_FIELDS)
        valid = " AND ".join([_ok("integer", f"prf_physn_npi_{n}")]
                             + [_ok("amount", f"{raw}_{n}") for raw, _ in _LINE_AMOUNTS])
        amounts = ", ".join(f"{_amt(f'{raw}_{n}')} AS {name}" for raw, name in _LINE_AMOUNTS)
        parts.append(
            f"SELECT desynpuf_id AS patient_id, clm_id AS claim_id, file_part AS snapshot_batch, "
            f"CAST({n} AS BIGINT) AS line_number, TRY_CAST(prf_physn_npi_{n} AS BIGINT) "
            f"AS provider_npi, hcpcs_cd_{n} AS procedure_code, "
            f"line_icd9_dgns_cd_{n} AS line_diagnosis_code, {amounts} "
            f"FROM carrier_claims WHERE desynpuf_id IS NOT NULL AND clm_id IS NOT NULL "
            f"AND ({present}) AND {valid}")
    return "\nUNION ALL\n".join(parts)


CARRIER_LINE_ITEMS_SQL = _line_items_sql()

CARRIER_PROCEDURE_CHARGES_SQL = f"""
WITH li AS ({CARRIER_LINE_ITEMS_SQL})
SELECT procedure_code, count(*) AS line_count, sum(allowed_charge_amt) AS total_allowed,
       sum(payment_amt) AS total_paid,
       CASE WHEN sum(allowed_charge_amt) <> 0 THEN sum(payment_amt) / sum(allowed_charge_amt)
       END AS paid_share
FROM li GROUP BY procedure_code"""

CARRIER_LINE_COVERAGE_SQL = f"""
WITH li AS ({CARRIER_LINE_ITEMS_SQL})
SELECT line_number, count(*) AS line_count,
       count(DISTINCT (claim_id, snapshot_batch)) AS claims_with_line,
       sum(payment_amt) AS total_payment,
       sum(payment_amt) / sum(sum(payment_amt)) OVER () AS payment_share
FROM li GROUP BY line_number"""

MERGED_FACT_SQL = STAGED_CTES + """
SELECT * EXCLUDE (landed_at, rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY medical_claim_pk
        ORDER BY landed_at DESC, patient_id DESC NULLS LAST, claim_id DESC NULLS LAST,
                 segment DESC NULLS LAST, claims_start_date DESC NULLS LAST,
                 claims_end_date DESC NULLS LAST, program_payment_amt DESC NULLS LAST,
                 total_patient_cost DESC NULLS LAST, primary_diagnosis_code DESC NULLS LAST,
                 claim_category DESC NULLS LAST, length_of_stay_days DESC NULLS LAST,
                 patient_age_at_claim DESC NULLS LAST, total_gross_claim_amt DESC NULLS LAST,
                 primary_diagnosis_description DESC NULLS LAST, birth_date DESC NULLS LAST,
                 gender DESC NULLS LAST, state_code DESC NULLS LAST) AS rn
    FROM fact_landed)
WHERE rn = 1"""

BENEFICIARY_HISTORY_SQL = STAGED_CTES + """
, y AS (
    SELECT * FROM (SELECT *, row_number() OVER (
              PARTITION BY patient_id, snapshot_year
              ORDER BY birth_date DESC NULLS LAST, death_date DESC NULLS LAST,
                       gender DESC NULLS LAST, vital_status DESC NULLS LAST,
                       state_code DESC NULLS LAST) AS rn
          FROM stg_beneficiary_year) WHERE rn = 1
),
c AS (
    SELECT *, CASE WHEN lag(snapshot_year) OVER w IS NULL
                    OR lag(birth_date) OVER w IS DISTINCT FROM birth_date
                    OR lag(death_date) OVER w IS DISTINCT FROM death_date
                    OR lag(gender) OVER w IS DISTINCT FROM gender
                    OR lag(state_code) OVER w IS DISTINCT FROM state_code
               THEN 1 ELSE 0 END AS starts
    FROM y WINDOW w AS (PARTITION BY patient_id ORDER BY snapshot_year)
),
v AS (
    SELECT *, sum(starts) OVER (PARTITION BY patient_id ORDER BY snapshot_year) AS version
    FROM c
),
g AS (
    SELECT patient_id, version, min(snapshot_year) AS valid_from_year,
           max(snapshot_year) AS valid_to_year, any_value(birth_date) AS birth_date,
           any_value(death_date) AS death_date, any_value(gender) AS gender,
           any_value(state_code) AS state_code
    FROM v GROUP BY patient_id, version
)
SELECT patient_id, valid_from_year, valid_to_year, birth_date, death_date, gender, state_code,
       valid_to_year = max(valid_to_year) OVER (PARTITION BY patient_id) AS is_current
FROM g"""


def _profile_sql() -> str:
    from claimsmith.schemas import BENEFICIARY_RAW, CARRIER_RAW, INPATIENT_RAW
    tables = {
        "beneficiary_summary": BENEFICIARY_RAW + ["file_year"],
        "inpatient_claims": INPATIENT_RAW + ["landed_at"],
        "carrier_claims": CARRIER_RAW + ["file_part", "landed_at"],
    }
    parts = []
    for table, cols in tables.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) AS row_count, count(*) - count({c}) AS null_count, "
                         f"count(DISTINCT {c}) AS distinct_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_RAW_COLUMNS_SQL = _profile_sql()

PUBLISH_DASHBOARD_EXTRACTS_SQL = STAGED_CTES + """
SELECT 'spend_by_state' AS extract_name,
       (SELECT count(DISTINCT coalesce(state_code, '<null>')) FROM fact) AS row_count
UNION ALL SELECT 'avg_payment_by_diagnosis',
       (SELECT count(*) FROM (SELECT DISTINCT primary_diagnosis_code,
                                              primary_diagnosis_description FROM fact))
UNION ALL SELECT 'patient_cost_trend',
       (SELECT count(DISTINCT date_trunc('month', claims_start_date)) FROM fact)
UNION ALL SELECT 'cost_by_age',
       (SELECT count(*) FROM (SELECT DISTINCT patient_age_at_claim FROM fact))
UNION ALL SELECT 'top_diagnoses',
       (SELECT least(10, count(*)) FROM (SELECT DISTINCT primary_diagnosis_code,
                                                         primary_diagnosis_description FROM fact))"""

PUBLISH_SILVER_VIEWS_SQL = STAGED_CTES + """
SELECT 'stg_beneficiary_2008' AS view_name,
       (SELECT count(*) FROM stg_beneficiary_year WHERE snapshot_year = '2008') AS row_count
UNION ALL SELECT 'stg_beneficiary_2009',
       (SELECT count(*) FROM stg_beneficiary_year WHERE snapshot_year = '2009')
UNION ALL SELECT 'stg_beneficiary_2010',
       (SELECT count(*) FROM stg_beneficiary_year WHERE snapshot_year = '2010')
UNION ALL SELECT 'stg_beneficiaries', (SELECT count(*) FROM stg_beneficiaries)
UNION ALL SELECT 'stg_inpatient', (SELECT count(*) FROM stg_inpatient)
UNION ALL SELECT 'stg_carrier_a', (SELECT count(*) FROM stg_carrier WHERE snapshot_batch = 'A')
UNION ALL SELECT 'stg_carrier_b', (SELECT count(*) FROM stg_carrier WHERE snapshot_batch = 'B')
UNION ALL SELECT 'stg_carrier', (SELECT count(*) FROM stg_carrier)"""

REFRESH_CLAIMS_WAREHOUSE_SQL = STAGED_CTES + """
, n AS (
    SELECT attending_physician_npi AS npi FROM stg_inpatient
    UNION SELECT operating_physician_npi FROM stg_inpatient
    UNION SELECT provider_physician_npi FROM stg_carrier
),
checks AS (
    SELECT (SELECT count(*) FROM (SELECT medical_claim_pk FROM fact
                                  WHERE medical_claim_pk IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) > 0 AS f1,
           (SELECT count(*) FROM fact WHERE medical_claim_pk IS NULL) > 0 AS f2,
           (SELECT count(*) FROM fact
            WHERE program_payment_amt < -10000.0 OR isnan(program_payment_amt)) > 0 AS f3
)
SELECT 'fct_medical_claims' AS table_name, (SELECT count(*) FROM fact) AS row_count,
       (SELECT CAST(f1 AS BIGINT) + CAST(f2 AS BIGINT) + CAST(f3 AS BIGINT) FROM checks)
           AS checks_failed
UNION ALL SELECT 'dim_providers', (SELECT count(*) FROM n WHERE npi IS NOT NULL), 0
UNION ALL SELECT 'dim_date', CAST(DATE '2010-12-31' - DATE '2008-01-01' AS BIGINT), 0"""

REPEATED_RAW_CLAIM_ROWS_SQL = """
WITH i AS (SELECT *, count(*) AS n FROM inpatient_claims GROUP BY ALL),
     c AS (SELECT *, count(*) AS n FROM carrier_claims GROUP BY ALL)
SELECT 'inpatient' AS source, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups,
       CAST(sum(n) AS BIGINT) - count(*) AS extra_rows FROM i
UNION ALL
SELECT 'carrier', CAST(sum(n) AS BIGINT), count(*), count(*) FILTER (WHERE n > 1),
       CAST(sum(n) AS BIGINT) - count(*) FROM c"""

FREQUENT_DIAGNOSIS_CODES_SQL = STAGED_CTES + """
SELECT primary_diagnosis_code, count(*) AS approx_rows FROM fact
WHERE primary_diagnosis_code IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact)"""


def _strict_failures_sql() -> str:
    """Failing fields of each source, counted from the report of bad fields."""
    totals = []
    for source, clean in (("beneficiary", _BENE_OK), ("inpatient", _INP_OK), ("carrier", _CAR_OK)):
        keys = "desynpuf_id IS NOT NULL" + ("" if source == "beneficiary" else " AND clm_id IS NOT NULL")
        totals.append(f"SELECT '{source}' AS source, count(*) FILTER (NOT ({clean})) AS source_failing_rows, "
                      f"count(*) AS source_rows FROM {_TABLES[source]} WHERE {keys}")
    return f"""
WITH bad AS ({VALIDATE_RAW_CLAIMS_SQL}), totals AS ({" UNION ALL ".join(totals)})
SELECT source, field, reason, count(*) AS failing_rows, source_failing_rows, source_rows
FROM bad JOIN totals USING (source) GROUP BY ALL"""


STRICT_STAGING_FAILURES_SQL = _strict_failures_sql()

PROVIDER_DIM_ORPHANS_SQL = f"""
WITH dim AS ({BUILD_PROVIDER_DIM_SQL}), claims AS (
    SELECT [at_physn_npi, op_physn_npi, ot_physn_npi] AS raw, {_date('clm_from_dt')} AS day
    FROM inpatient_claims WHERE desynpuf_id IS NOT NULL AND clm_id IS NOT NULL AND {_INP_OK}
    UNION ALL
    SELECT [prf_physn_npi_1, prf_physn_npi_2, prf_physn_npi_3], {_date('clm_from_dt')}
    FROM carrier_claims WHERE desynpuf_id IS NOT NULL AND clm_id IS NOT NULL AND {_CAR_OK}
), named AS (
    SELECT unnest(list_distinct([TRY_CAST(x AS BIGINT) FOR x IN raw IF regexp_full_match(x, '[0-9]+')])) AS npi
    FROM claims WHERE day BETWEEN DATE '2008-01-01' AND DATE '2010-12-31'
), counted AS (SELECT npi, count(*) AS n FROM named GROUP BY npi)
SELECT npi AS provider_npi, 'not_in_dimension' AS problem, n AS claim_rows
FROM counted WHERE npi NOT IN (SELECT provider_npi FROM dim)
UNION ALL
SELECT provider_npi, 'not_in_window', 0 FROM dim WHERE provider_npi NOT IN (SELECT npi FROM counted)"""

HOSPITAL_READMISSIONS_SQL = STAGED_CTES + """
, stays AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT patient_id, claim_id, provider_institution_id, min(admission_date) AS admitted,
               max(discharge_date) AS discharged
        FROM stg_inpatient GROUP BY 1, 2, 3)
    WHERE admitted IS NOT NULL AND discharged IS NOT NULL
)
SELECT provider_institution_id, count(*) AS stays, count(*) FILTER (again) AS readmitted_stays,
       count(*) FILTER (again) / count(*) AS readmission_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM stays o WHERE o.patient_id = s.patient_id AND o.id <> s.id
                        AND o.admitted - s.discharged BETWEEN 1 AND 30) AS again FROM stays s)
WHERE discharged BETWEEN DATE '2008-01-01' AND DATE '2010-12-31' GROUP BY 1"""

PROVIDER_CHARGE_INDEX_SQL = f"""
WITH li AS (SELECT * FROM ({CARRIER_LINE_ITEMS_SQL}) WHERE provider_npi IS NOT NULL
            AND procedure_code IS NOT NULL AND NOT isnan(allowed_charge_amt)),
lines AS (SELECT *, avg(allowed_charge_amt) OVER (PARTITION BY procedure_code) AS expected FROM li)
SELECT provider_npi, md5(CAST(provider_npi AS VARCHAR)) AS provider_key, count(*) AS line_count,
       count(DISTINCT procedure_code) AS procedure_count, sum(allowed_charge_amt) AS total_allowed,
       sum(expected) AS total_expected,
       CASE WHEN sum(expected) <> 0 THEN sum(allowed_charge_amt) / sum(expected) END AS charge_index
FROM lines GROUP BY provider_npi"""

NIGHTLY_TOTALS_SQL = f"""
WITH fact AS ({MERGED_FACT_SQL}), grouped AS (
    SELECT 'state' AS summary, state_code AS group_value, * FROM fact
    UNION ALL SELECT 'diagnosis', primary_diagnosis_code, * FROM fact
    UNION ALL SELECT 'month', strftime(date_trunc('month', claims_start_date), '%Y-%m-%d'), * FROM fact
    UNION ALL SELECT 'age', CAST(patient_age_at_claim AS VARCHAR), * FROM fact)
SELECT summary, group_value, count(*) AS claim_count, sum(program_payment_amt) AS total_payment,
       sum(total_patient_cost) AS total_patient_cost
FROM grouped GROUP BY 1, 2"""

PARENT_CODE_SQL = STAGED_CTES + """
, claims AS (
    SELECT md5(claim_id || '-Inpatient-' || coalesce(segment, '_dbt_utils_surrogate_key_null_')) AS medical_claim_pk,
           primary_diagnosis_code, claims_start_date FROM stg_inpatient
    UNION ALL SELECT md5(claim_id || '-Carrier-' || segment), primary_diagnosis_code, claims_start_date FROM stg_carrier
), best AS (
    SELECT c.code, arg_max(l.icd9_code, length(l.icd9_code)) AS matched_code
    FROM (SELECT DISTINCT primary_diagnosis_code AS code FROM claims) c
    JOIN icd9_codes l ON l.icd9_code = c.code OR (starts_with(c.code, l.icd9_code) AND length(l.icd9_code) >= 3)
    GROUP BY 1
)
SELECT medical_claim_pk, primary_diagnosis_code, matched_code, description AS matched_description
FROM claims LEFT JOIN best ON code = primary_diagnosis_code LEFT JOIN icd9_codes ON icd9_code = matched_code
WHERE claims_start_date BETWEEN DATE '2008-01-01' AND DATE '2010-12-31'"""
