"""Questions answered from the claims fact and the staged claims.

All are grouped aggregates: Spark runs a partial aggregate in every scan task and
shuffles one row per group and task, so a hot patient or state never lands whole
in one task. Windows run only on already-aggregated rows of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions import month_start, period_start, surrogate_key
from claimsmith.operators.joins import join_lookup, longest_listed_prefix
from claimsmith.operators.relational import filter_date_window, union_parts, with_total
from claimsmith.plans.marts import FACT_WINDOW


def _rows() -> F.Column:
    return F.count(F.lit(1))


def spend_by_state(fact: DataFrame) -> DataFrame:
    """Programme payment and claim count per patient state (NULL state kept)."""
    return fact.groupBy("state_code").agg(
        F.sum("program_payment_amt").alias("total_payment"),
        _rows().alias("claim_count"))


def avg_payment_by_diagnosis(fact: DataFrame) -> DataFrame:
    """Average payment per diagnosis code and description; zero and negative count."""
    g = fact.groupBy("primary_diagnosis_code", "primary_diagnosis_description").agg(
        F.sum("program_payment_amt").alias("_total"), _rows().alias("claim_count"))
    return g.select("primary_diagnosis_code", "primary_diagnosis_description",
                    (F.col("_total") / F.col("claim_count")).alias("avg_payment"),
                    "claim_count")


def patient_cost_trend(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Patient out-of-pocket cost per month (or quarter, year) of claim start."""
    g = fact.groupBy(period_start("claims_start_date", grain).alias("period")).agg(
        F.sum("total_patient_cost").alias("total_cost"), _rows().alias("claim_count"))
    return g.select("period", "total_cost",
                    (F.col("total_cost") / F.col("claim_count")).alias("avg_cost"),
                    "claim_count")


def cost_by_age(fact: DataFrame) -> DataFrame:
    """Claim count and patient cost per age at claim (NULL age kept)."""
    g = fact.groupBy("patient_age_at_claim").agg(
        _rows().alias("claim_count"), F.sum("total_patient_cost").alias("total_cost"),
        F.max("total_patient_cost").alias("max_cost"))
    return g.select("patient_age_at_claim", "claim_count", "total_cost",
                    (F.col("total_cost") / F.col("claim_count")).alias("avg_cost"), "max_cost")


def top_diagnoses(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k diagnosis groups with the highest average payment (NaN highest)."""
    order = [F.col("avg_payment").desc(), F.col("primary_diagnosis_code").asc_nulls_last(),
             F.col("primary_diagnosis_description").asc_nulls_last()]
    top = avg_payment_by_diagnosis(fact).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "primary_diagnosis_code", "primary_diagnosis_description",
                      "avg_payment", "claim_count")


def patient_annual_spend(fact: DataFrame) -> DataFrame:
    """Claims, payment, own cost and gross amount per patient and claim year."""
    return fact.groupBy("patient_id",
                        F.year("claims_start_date").cast("bigint").alias("year")).agg(
        _rows().alias("claim_count"),
        F.count(F.when(F.col("claim_category") == "Inpatient", 1)).alias("inpatient_count"),
        F.sum("program_payment_amt").alias("total_payment"),
        F.sum("total_patient_cost").alias("total_cost"),
        F.sum("total_gross_claim_amt").alias("total_gross"))


def top_patients_by_spend(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k patients with the largest gross claim amount, in one pass over the fact.

    A patient has one current state, so grouping by both keeps one row a patient.
    """
    order = [F.col("total_gross").desc(), F.col("patient_id").asc_nulls_last()]
    top = fact.groupBy("patient_id", "state_code").agg(
        F.sum("total_gross_claim_amt").alias("total_gross"), _rows().alias("claim_count")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "patient_id", "state_code", "total_gross", "claim_count")


def running_patient_cost(fact: DataFrame) -> DataFrame:
    """Each patient's cumulative out-of-pocket cost by claim start day.

    Rows are first reduced to one per patient and day, so the window sorts at most
    one row per day of the window for any patient, however many claims it has.
    """
    days = fact.groupBy("patient_id", "claims_start_date").agg(
        _rows().alias("day_claims"), F.sum("total_patient_cost").alias("day_cost"))
    w = (Window.partitionBy("patient_id").orderBy("claims_start_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("patient_id", "claims_start_date", "day_claims", "day_cost",
                       F.sum("day_cost").over(w).alias("cumulative_cost"))


def state_month_over_month(fact: DataFrame) -> DataFrame:
    """Monthly payment per state with the change from the previous calendar month."""
    g = (fact.where(F.col("state_code").isNotNull())
         .groupBy("state_code", month_start("claims_start_date").alias("month"))
         .agg(F.sum("program_payment_amt").alias("total_payment")))
    w = Window.partitionBy("state_code").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total_payment").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month"), -1), prev_total)
    out = g.select("state_code", "month", "total_payment", prev.alias("prev_payment"))
    return out.withColumn("change", F.col("total_payment") - F.col("prev_payment"))


def age_band(col: str = "patient_age_at_claim", width: int = 5) -> F.Column:
    """Age rounded down to a multiple of the band width."""
    return (F.floor(F.col(col) / F.lit(width)) * F.lit(width)).cast("bigint")


def cost_by_age_band(fact: DataFrame) -> DataFrame:
    """Patient cost and payment per five-year age band at claim."""
    g = fact.groupBy(age_band().alias("band_start")).agg(
        _rows().alias("claim_count"), F.countDistinct("patient_id").alias("patient_count"),
        F.sum("total_patient_cost").alias("total_cost"),
        F.sum("program_payment_amt").alias("total_payment"))
    return g.withColumn("avg_cost", F.col("total_cost") / F.col("claim_count"))


def monthly_spend_by_category(fact: DataFrame) -> DataFrame:
    """Monthly payment and gross amount for inpatient and carrier claims."""
    return fact.groupBy(month_start("claims_start_date").alias("month"), "claim_category").agg(
        F.sum("program_payment_amt").alias("total_payment"),
        F.sum("total_gross_claim_amt").alias("total_gross"),
        _rows().alias("claim_count"), F.countDistinct("patient_id").alias("patient_count"))


def spend_by_gender(fact: DataFrame) -> DataFrame:
    """Claims, distinct patients, payment and patient cost per gender (NULL kept)."""
    return fact.groupBy("gender").agg(
        _rows().alias("claim_count"), F.countDistinct("patient_id").alias("patient_count"),
        F.sum("program_payment_amt").alias("total_payment"),
        F.sum("total_patient_cost").alias("total_cost"))


def spend_rollup_state_year_category(fact: DataFrame) -> DataFrame:
    """Totals by state, year and category with all subtotals and a grand total."""
    rows = fact.select("state_code", F.year("claims_start_date").cast("bigint").alias("year"),
                       "claim_category", "program_payment_amt", "total_gross_claim_amt")
    g = rows.rollup("state_code", "year", "claim_category").agg(
        (F.lit(3) - F.grouping("state_code") - F.grouping("year")
         - F.grouping("claim_category")).cast("bigint").alias("level"),
        F.sum("program_payment_amt").alias("total_payment"),
        F.sum("total_gross_claim_amt").alias("total_gross"),
        _rows().alias("claim_count"))
    return g.select("level", "state_code", "year", "claim_category", "total_payment",
                    "total_gross", "claim_count")


def claims_per_patient_histogram(fact: DataFrame) -> DataFrame:
    """How many patients have exactly n fact rows, for every n that occurs."""
    per = fact.groupBy("patient_id").agg(_rows().alias("claims_per_patient"))
    g = per.groupBy("claims_per_patient").agg(_rows().alias("patient_count"))
    return g.withColumn("rows_total", F.col("claims_per_patient") * F.col("patient_count"))


def _in_window(staged: DataFrame) -> DataFrame:
    return filter_date_window(staged, "claims_start_date", *FACT_WINDOW)


def inpatient_cost_by_drg(inpatient: DataFrame) -> DataFrame:
    """Hospital payments and stay length per diagnosis-related group."""
    g = _in_window(inpatient).groupBy("drg_code").agg(
        _rows().alias("claim_rows"), F.sum("program_payment_amt").alias("total_payment"),
        F.avg("length_of_stay_days").alias("avg_stay"),
        F.sum("total_patient_cost").alias("total_patient_cost"))
    return g.select("drg_code", "claim_rows", "total_payment",
                    (F.col("total_payment") / F.col("claim_rows")).alias("avg_payment"),
                    "avg_stay", "total_patient_cost")


def length_of_stay_distribution(inpatient: DataFrame) -> DataFrame:
    """Hospital claim rows and payment per reported stay length, with their share."""
    g = _in_window(inpatient).groupBy("length_of_stay_days").agg(
        _rows().alias("claim_rows"), F.sum("program_payment_amt").alias("total_payment"))
    g = with_total(g, "claim_rows", "_all")
    return g.select("length_of_stay_days", "claim_rows", "total_payment",
                    (F.col("claim_rows") / F.col("_all")).alias("share"))


def third_party_payments(inpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """Other payers' payments, which the gross amount leaves out, per category."""
    cols = ["claims_start_date", "primary_payer_paid_amt", "program_payment_amt",
            "total_patient_cost"]
    rows = (inpatient.select(*cols, F.lit("Inpatient").alias("claim_category"))
            .unionByName(carrier.select(*cols, F.lit("Carrier").alias("claim_category"))))
    return _in_window(rows).groupBy("claim_category").agg(
        _rows().alias("claim_rows"),
        F.count(F.when(F.col("primary_payer_paid_amt") > 0, 1)).alias("rows_with_third_party"),
        F.sum("primary_payer_paid_amt").alias("total_third_party"),
        F.sum("program_payment_amt").alias("total_payment"),
        F.sum("total_patient_cost").alias("total_patient_cost"))


def carrier_procedure_charges(line_items: DataFrame) -> DataFrame:
    """Allowed charge against payment per procedure code, over all line items."""
    g = line_items.groupBy("procedure_code").agg(
        _rows().alias("line_count"), F.sum("allowed_charge_amt").alias("total_allowed"),
        F.sum("payment_amt").alias("total_paid"))
    return g.withColumn("paid_share", F.when(F.col("total_allowed") != 0,
                                             F.col("total_paid") / F.col("total_allowed")))


def carrier_line_coverage(line_items: DataFrame) -> DataFrame:
    """Carrier payment on each line number, including lines 2 and 3 the fact ignores."""
    g = line_items.groupBy("line_number").agg(
        _rows().alias("line_count"),
        F.countDistinct("claim_id", "snapshot_batch").alias("claims_with_line"),
        F.sum("payment_amt").alias("total_payment"))
    g = with_total(g, "total_payment", "_all")
    return g.select("line_number", "line_count", "claims_with_line", "total_payment",
                    F.try_divide("total_payment", "_all").alias("payment_share"))


def provider_claim_activity(inpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """Claim rows, distinct patients and payment per physician NPI and role."""
    from claimsmith.functions import surrogate_key
    roles = (
        inpatient.select(F.col("attending_physician_npi").alias("provider_npi"),
                         F.lit("attending").alias("role"), "patient_id", "program_payment_amt")
        .unionByName(inpatient.select(F.col("operating_physician_npi").alias("provider_npi"),
                                      F.lit("operating").alias("role"), "patient_id",
                                      "program_payment_amt"))
        .unionByName(carrier.select(F.col("provider_physician_npi").alias("provider_npi"),
                                    F.lit("performing").alias("role"), "patient_id",
                                    "program_payment_amt")))
    g = roles.where(F.col("provider_npi").isNotNull()).groupBy("provider_npi", "role").agg(
        _rows().alias("claim_rows"), F.countDistinct("patient_id").alias("patient_count"),
        F.sum("program_payment_amt").alias("total_payment"))
    return g.select("provider_npi", "role", surrogate_key("provider_npi").alias("provider_key"),
                    "claim_rows", "patient_count", "total_payment")


# Distinct-count sketches use 2^16 buckets: about 0.4% standard error.
HLL_LG_K = 16


def _approx_distinct(col: str) -> F.Column:
    """Distinct count from a mergeable HLL sketch, built partially in every task."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("bigint")


def approx_patients_by_state(fact: DataFrame) -> DataFrame:
    """Approximate distinct patients per state, with the exact claim count."""
    return fact.groupBy("state_code").agg(_approx_distinct("patient_id").alias("approx_patients"),
                                          _rows().alias("claim_count"))


def approx_monthly_active_patients(fact: DataFrame) -> DataFrame:
    """Approximate distinct patients with a claim starting in each month."""
    return fact.groupBy(month_start("claims_start_date").alias("month")).agg(
        _approx_distinct("patient_id").alias("approx_patients"), _rows().alias("claim_count"))


# Rank accuracy of the quantile sketches: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_payment_quantiles_by_category(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment per category and year."""
    q = F.percentile_approx("program_payment_amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = (fact.where(~F.isnan("program_payment_amt"))
         .groupBy("claim_category", F.year("claims_start_date").cast("bigint").alias("year"))
         .agg(_rows().alias("claim_count"), q.alias("_q")))
    return g.select("claim_category", "year", "claim_count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_cost_quantiles_by_age_band(fact: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of patient cost per age band."""
    q = F.percentile_approx("total_patient_cost", [0.5, 0.95], QUANTILE_ACCURACY)
    g = fact.groupBy(age_band().alias("band_start")).agg(_rows().alias("claim_count"),
                                                         q.alias("_q"))
    return g.select("band_start", "claim_count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"))


def frequent_diagnosis_codes(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Diagnosis codes carrying at least ``min_share`` of all fact rows.

    Counts are exact. Each code's count is compared with the total as a one-value
    subquery, so the distinct codes, unchecked text, never meet in one task.
    """
    g = fact.groupBy("primary_diagnosis_code").agg(_rows().alias("approx_rows"))
    total = g.agg(F.sum("approx_rows")).scalar()
    return (g.where(F.col("primary_diagnosis_code").isNotNull()
                    & (F.col("approx_rows") >= F.lit(min_share) * total))
            .select("primary_diagnosis_code", "approx_rows"))


def hospital_readmissions(inpatient: DataFrame, days: int = 30) -> DataFrame:
    """Share of hospital stays followed by another admission of the patient within ``days``.

    Admissions are counted per patient and day and cut into blocks of ``days``; the days after
    a discharge touch two blocks at most, so the join has plain equal keys and stays small
    however many stays one patient has.
    """
    key = ["patient_id", "claim_id", "provider_institution_id"]
    stays = inpatient.groupBy(*key).agg(F.min("admission_date").alias("admitted"), F.max("discharge_date").alias("discharged"))
    stays = stays.where("admitted IS NOT NULL AND discharged IS NOT NULL")
    block = lambda day: F.floor(F.unix_date(day) / days)
    admissions = stays.groupBy("patient_id", F.col("admitted").alias("day")).agg(F.count(F.lit(1)).alias("admissions"))
    admissions = admissions.withColumn("block", block(F.col("day")))
    # Stays of one patient and hospital with equal dates have the same answer: count them together.
    index = filter_date_window(stays, "discharged", *FACT_WINDOW).groupBy(
        "patient_id", "provider_institution_id", "admitted", "discharged").agg(F.count(F.lit(1)).alias("stays"))
    blocks = index.withColumn("block", F.explode(F.array_distinct(F.array(
        block(F.date_add("discharged", 1)), block(F.date_add("discharged", days))))))
    gap = F.datediff("day", "discharged")
    # A stay whose own dates are out of order is no readmission of itself.
    others = F.when(gap.between(1, days), F.col("admissions") - (F.col("day") == F.col("admitted")).cast("int"))
    found = blocks.join(admissions, ["patient_id", "block"], "left").groupBy(*index.columns).agg(
        F.coalesce(F.sum(others), F.lit(0)).alias("others"))
    return found.groupBy("provider_institution_id").agg(
        F.sum("stays").alias("stays"),
        F.sum(F.when(F.col("others") > 0, F.col("stays")).otherwise(0)).alias("readmitted_stays"),
    ).withColumn("readmission_rate", F.col("readmitted_stays") / F.col("stays"))


def provider_charge_index(line_items: DataFrame) -> DataFrame:
    """Each physician's allowed charges against the mean charge for the same procedures.

    Lines are summed per physician and procedure first; procedure means come from those sums.
    """
    lines = line_items.where("provider_npi IS NOT NULL AND procedure_code IS NOT NULL AND NOT isnan(allowed_charge_amt)")
    sums = lines.groupBy("provider_npi", "procedure_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("allowed_charge_amt").alias("allowed"))
    means = sums.groupBy("procedure_code").agg((F.sum("allowed") / F.sum("n")).alias("mean"))
    totals = sums.join(means, "procedure_code").groupBy("provider_npi").agg(
        F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("procedure_count"),
        F.sum("allowed").alias("total_allowed"), F.sum(F.col("n") * F.col("mean")).alias("total_expected"))
    return totals.select("provider_npi", surrogate_key("provider_npi").alias("provider_key"), "line_count", "procedure_count",
                         "total_allowed", "total_expected", F.try_divide("total_allowed", "total_expected").alias("charge_index"))


def predict_patient_cost(inpatient: DataFrame, carrier: DataFrame, year: int = 2010) -> DataFrame:
    """Each patient's gross claim amount of ``year``, predicted from the two years before.

    A line fitted from the first year's amounts to the second year's is applied to the second
    year's; claims from ``year`` on only give the actual amount. The driver gets the line's two
    numbers. Without a line to fit, the second year's amount is the prediction.
    """
    gross = F.col("program_payment_amt") + F.col("total_patient_cost")
    claims = union_parts([t.select("patient_id", F.year("claims_start_date").alias("year"), gross.alias("gross"))
                          for t in (inpatient, carrier)]).where(~F.isnan("gross"))
    total = lambda at: F.sum(F.when(F.col("year") == at, F.col("gross")).otherwise(0.0))
    patients = claims.where(F.col("year").between(year - 2, year)).groupBy("patient_id").agg(
        total(year - 2).alias("first"), total(year - 1).alias("second"), total(year).alias("actual_gross"),
        F.min("year").alias("since")).where(F.col("since") < year)
    line = patients.agg(F.regr_slope("second", "first").alias("slope"), F.regr_intercept("second", "first").alias("base")).first()
    slope, base = (1.0, 0.0) if line.slope is None or line.base is None else (line.slope, line.base)
    return patients.select("patient_id", F.greatest(F.lit(0.0), F.lit(base) + F.lit(slope) * F.col("second")).alias("predicted_gross"),
                           "actual_gross")


def label_claims_by_parent_code(claims: DataFrame, lookup: DataFrame) -> DataFrame:
    """Claims with the description of their diagnosis code or else of the nearest broader one listed.

    ``claims`` are conformed claims. A code listed k times gives k rows per claim, as in the fact.
    """
    codes = longest_listed_prefix(claims.select(F.col("primary_diagnosis_code").alias("code")),
                                  lookup.select(F.col("icd9_code").alias("code")))
    keyed = claims.select(surrogate_key("claim_id", "claim_category", "segment").alias("medical_claim_pk"), "primary_diagnosis_code")
    matched = join_lookup(keyed, codes, "primary_diagnosis_code", "code")
    described = lookup.select("icd9_code", F.col("description").alias("matched_description"))
    return join_lookup(matched, described, "matched_code", "icd9_code").select(
        "medical_claim_pk", "primary_diagnosis_code", "matched_code", "matched_description")
