"""Hand-made edge cases with outputs worked out by hand, and mutations that must fail.

All patient, claim and code values below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimsmith.plans import audits, marts, staging
from claimsmith.plans.models import ClaimsModels
from claimsmith.schemas import BENEFICIARY_RAW, CARRIER_RAW, INPATIENT_RAW, all_string_schema

BENE_COLS = ["desynpuf_id", "bene_birth_dt", "bene_death_dt", "bene_sex_ident_cd",
             "sp_state_code", "file_year"]
BENE_ROWS = [
    ("P1", "19431231", None, "1", "39", "2008"),
    ("P2", "19250101", "20080701", "2", "26", "2008"),
    (None, "19300101", None, "1", "01", "2008"),
    ("P1", "19431231", None, "1", "39", "2009"),
    ("P3", "19500615", None, "9", "33", "2009"),
    ("P1", "19431231", None, "1", "05", "2010"),
]

INP_COLS = ["desynpuf_id", "clm_id", "segment", "prvdr_num", "clm_from_dt", "clm_thru_dt",
            "clm_admsn_dt", "nch_bene_dschrg_dt", "clm_drg_cd", "icd9_dgns_cd_1",
            "icd9_prcdr_cd_1", "at_physn_npi", "op_physn_npi", "clm_pmt_amt",
            "nch_prmry_pyr_clm_pd_amt", "nch_bene_ip_ddctbl_amt",
            "nch_bene_pta_coinsrnc_lblty_am", "nch_bene_blood_ddctbl_lblty_am",
            "clm_utlztn_day_cnt"]
INP_ROWS = [
    ("P1", "100", "1", "2600GD", "20080101", "20080105", "20080101", "20080105", "217", "0389",
     None, "123", "456", "4000.00", "500.00", "1024.00", None, "10.00", "4"),
    ("P1", "100", "2", "2600GD", "20080106", "20080107", "20080101", "20080107", "217", "0389",
     None, "123", None, "-10000.00", None, None, None, None, None),
    ("P2", "101", "1", "3900MB", "20071231", "20080102", "20071231", "20080102", "OTH", "4019",
     None, "777", None, "900.00", None, None, None, None, "2"),
    ("P2", "102", "1", "3900MB", None, None, "20080301", "20080302", "201", "4019",
     None, "123", None, "50.00", None, None, None, None, "1"),
    ("P2", None, "1", "3900MB", "20080401", "20080402", "20080401", "20080402", "201", "4019",
     None, "888", None, "60.00", None, None, None, None, "1"),
]

CAR_COLS = ["desynpuf_id", "clm_id", "clm_from_dt", "clm_thru_dt", "icd9_dgns_cd_1",
            "hcpcs_cd_1", "prf_physn_npi_1", "line_nch_pmt_amt_1", "line_bene_ptb_ddctbl_amt_1",
            "line_coinsrnc_amt_1", "line_bene_prmry_pyr_pd_amt_1", "line_alowd_chrg_amt_1",
            "line_nch_pmt_amt_2", "file_part"]
CAR_ROWS = [
    ("P2", "100", "20080615", "20080615", "4019", "99213", "0000000123", "50.00", "10.00",
     "20.00", None, "80.00", "999.00", "A"),
    ("P9", "200", "20101231", "20101231", "V5869", "G0008", "999", None, None, "5.00", None,
     "5.00", None, "A"),
    ("P3", "201", "20090614", "20090614", "4019", "99213", None, "30.00", None, None, None,
     "30.00", None, "B"),
    ("P3", "202", "20110101", "20110101", "4019", "99213", "456", "70.00", None, None, None,
     "70.00", None, "B"),
]

LOOKUP_ROWS = [("0389", "SEPTICEMIA NOS"), ("4019", "HYPERTENSION, UNSPECIFIED")]


def _raw(spark, all_cols, cols, rows):
    df = spark.createDataFrame(rows, all_string_schema(cols))
    return df.select(*[F.col(c) if c in cols else F.lit(None).cast("string").alias(c)
                       for c in all_cols])


def build_models(spark, bene=BENE_ROWS, inp=INP_ROWS, car=CAR_ROWS, lookup=LOOKUP_ROWS):
    b = _raw(spark, BENEFICIARY_RAW + ["file_year"], BENE_COLS, bene)
    i = _raw(spark, INPATIENT_RAW, INP_COLS, inp)
    c = _raw(spark, CARRIER_RAW + ["file_part"], CAR_COLS, car)
    lk = spark.createDataFrame(lookup, "icd9_code string, description string")
    return ClaimsModels(b, i, c, lk)


def test_fact_rows_match_the_worked_example(spark):
    fact = build_models(spark).fact
    rows = {(r.claim_id, r.claim_category, r.segment): r for r in fact.collect()}
    assert set(rows) == {("100", "Inpatient", "1"), ("100", "Inpatient", "2"),
                         ("100", "Carrier", "1"), ("200", "Carrier", "1"),
                         ("201", "Carrier", "1")}
    first = rows[("100", "Inpatient", "1")]
    assert (first.program_payment_amt, first.total_patient_cost, first.total_gross_claim_amt,
            first.length_of_stay_days, first.patient_age_at_claim, first.gender,
            first.state_code, first.primary_diagnosis_description) == (
        4000.0, 1034.0, 5034.0, 4, 65, "Male", "5", "SEPTICEMIA NOS")
    second = rows[("100", "Inpatient", "2")]
    assert (second.program_payment_amt, second.total_patient_cost,
            second.length_of_stay_days, second.patient_age_at_claim) == (-10000.0, 0.0, None, 65)
    carrier = rows[("100", "Carrier", "1")]
    assert (carrier.program_payment_amt, carrier.total_patient_cost,
            carrier.total_gross_claim_amt, carrier.length_of_stay_days,
            carrier.patient_age_at_claim, carrier.gender, carrier.state_code) == (
        50.0, 30.0, 80.0, 0, 83, "Female", "26")
    orphan = rows[("200", "Carrier", "1")]
    assert (orphan.program_payment_amt, orphan.total_patient_cost, orphan.patient_age_at_claim,
            orphan.gender, orphan.state_code, orphan.primary_diagnosis_description) == (
        0.0, 5.0, None, None, None, None)
    unknown = rows[("201", "Carrier", "1")]
    assert (unknown.patient_age_at_claim, unknown.gender, unknown.state_code) == (59, "Unknown",
                                                                                    "33")
    assert first.medical_claim_pk == "d9c1483204f76b69964919d96146547f"
    assert second.medical_claim_pk == "2a983a51e8bbec9a37b3a025045450ec"
    assert carrier.medical_claim_pk == "6da86c8a3214002ec16ec6ad8cb8546a"


def test_current_patients(spark):
    patients = {r.patient_id: r for r in build_models(spark).patients.collect()}
    assert set(patients) == {"P1", "P2", "P3"}
    assert patients["P1"].snapshot_year == "2010" and patients["P1"].state_code == "5"
    assert patients["P2"].snapshot_year == "2008" and patients["P2"].vital_status == "Deceased"
    assert patients["P3"].snapshot_year == "2009" and patients["P3"].gender == "Unknown"


def test_provider_dimension(spark):
    dim = {r.provider_npi: r.provider_key for r in build_models(spark).provider_dim.collect()}
    assert set(dim) == {123, 456, 777, 999}
    assert dim[123] == "202cb962ac59075b964b07152d234b70"


def test_date_dimension(spark):
    d = marts.build_date_dim(spark)
    assert d.count() == 1095
    agg = d.agg(F.min("date_actual"), F.max("date_actual"),
                F.count(F.when(F.col("day_type") == "Weekend", 1))).first()
    assert (str(agg[0]), str(agg[1]), agg[2]) == ("2008-01-01", "2010-12-30", 312)
    row = d.where(F.col("date_actual") == "2008-09-07").first()
    assert (row.month_name, row.day_of_week, row.day_type, row.quarter) == (
        "September", 1, "Weekend", 3)


def test_all_checks_pass_on_clean_fixture(spark):
    q = {r.check_name: (r.failures, r.passed)
         for r in audits.check_fact_quality(build_models(spark).fact).collect()}
    assert q == {n: (0, True) for n in audits.CHECK_NAMES}


def test_claim_in_both_files_repeats_its_key(spark):
    car = CAR_ROWS + [CAR_ROWS[1][:-1] + ("B",)]
    dup = audits.check_unique_claim_key(build_models(spark, car=car).fact).collect()
    assert [(r.n_rows) for r in dup] == [2]


def test_repeated_lookup_code_multiplies_rows(spark):
    lookup = LOOKUP_ROWS + [("4019", "ESSENTIAL HYPERTENSION")]
    fact = build_models(spark, lookup=lookup).fact
    assert fact.count() == 7
    assert audits.check_unique_claim_key(fact).count() == 2


@pytest.mark.parametrize("payment", ["-10000.01", "NaN"])
def test_payment_range_violations(spark, payment):
    inp = [INP_ROWS[0][:13] + (payment,) + INP_ROWS[0][14:]] + INP_ROWS[1:]
    bad = audits.check_payment_range(build_models(spark, inp=inp).fact).collect()
    assert len(bad) == 1 and bad[0].claim_id == "100" and bad[0].segment == "1"


def test_null_key_is_reported(spark):
    fact = build_models(spark).fact.withColumn(
        "medical_claim_pk", F.when(F.col("claim_id") == "200", None)
        .otherwise(F.col("medical_claim_pk")))
    assert audits.check_claim_key_not_null(fact).count() == 1
    assert audits.check_unique_claim_key(fact).count() == 0


@pytest.mark.parametrize("field,value,reason", [
    ("clm_from_dt", "20090229", "bad_date"), ("clm_pmt_amt", "abc", "bad_amount"),
    ("at_physn_npi", "12a", "bad_integer")])
def test_bad_fields_are_quarantined_not_staged(spark, field, value, reason):
    idx = INP_COLS.index(field)
    row = list(INP_ROWS[0])
    row[idx] = value
    m = build_models(spark, inp=[tuple(row)] + INP_ROWS[1:])
    staged = m.inpatient.where((F.col("claim_id") == "100") & (F.col("segment") == "1"))
    assert staged.count() == 0
    bad = m.bad_fields().collect()
    assert [(b.source, b.claim_id, b.field, b.raw_value, b.reason) for b in bad] == [
        ("inpatient", "100", field, value, reason)]
    rejected = staging.rejected_rows(m.inpatient_raw, "inpatient")
    assert rejected.count() == 1


def test_rows_without_ids_are_dropped_silently(spark):
    m = build_models(spark)
    assert m.inpatient.where(F.col("claim_id").isNull()).count() == 0
    assert m.beneficiary_years.where(F.col("patient_id").isNull()).count() == 0
    assert m.bad_fields().count() == 0


def test_strict_staging_fails_on_a_bad_field(spark):
    row = list(INP_ROWS[0])
    row[INP_COLS.index("clm_pmt_amt")] = "abc"
    m = build_models(spark, inp=[tuple(row)] + INP_ROWS[1:])
    with pytest.raises(Exception, match="untypable field"):
        staging.stage_inpatient(m.inpatient_raw, on_bad="fail").collect()
    assert staging.stage_inpatient(build_models(spark).inpatient_raw, on_bad="fail").count() == 4


def test_row_checks_share_one_scan_and_tag_each_failure(spark):
    inp = [INP_ROWS[0][:13] + ("NaN",) + INP_ROWS[0][14:]] + INP_ROWS[1:]
    fact = build_models(spark, inp=inp).fact.withColumn(
        "medical_claim_pk", F.when((F.col("claim_id") == "100") & (F.col("segment") == "1")
                                   & (F.col("claim_category") == "Inpatient"), None)
        .otherwise(F.col("medical_claim_pk")))
    tags = sorted(r.check_name for r in audits.row_check_failures(fact).collect())
    assert tags == ["accepted_range_program_payment_amt", "not_null_medical_claim_pk"]


def test_checks_on_the_stored_fact(spark, scratch):
    from claimsmith.plans import warehouse
    m = build_models(spark, car=CAR_ROWS + [CAR_ROWS[1][:-1] + ("B",)])
    wh = warehouse.Warehouse(scratch)
    summary = {r.check_name: (r.failures, r.passed)
               for r in warehouse.check_fact_quality_on_store(m, wh).collect()}
    assert summary == {"unique_medical_claim_pk": (1, False),
                       "not_null_medical_claim_pk": (0, True),
                       "accepted_range_program_payment_amt": (0, True)}


def test_a_fact_with_no_rows_is_stored_and_checked(spark, scratch):
    from claimsmith.plans import warehouse
    late = [r[:4] + ("20120101",) + r[5:] for r in INP_ROWS]
    m = build_models(spark, inp=late, car=[r[:2] + ("20120101",) + r[3:] for r in CAR_ROWS])
    wh = warehouse.Warehouse(scratch)
    assert warehouse.build_claims_fact(m, wh).count() == 0
    summary = {r.check_name: r.passed for r in spark.read.parquet(
        wh.path("checks", "summary")).collect()}
    assert all(summary.values()) and len(summary) == 3
