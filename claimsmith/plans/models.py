"""The chain of models from raw tables to the fact, as one lazily built object."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.joins import ROWS_PER_TASK, hot_keys, key_counts
from claimsmith.plans import marts, staging
from claimsmith.sources.tables import RawTables


@dataclass
class ClaimsModels:
    """Staged and gold models over one set of raw tables.

    Nothing runs until an action: each property is a DataFrame whose plan reads only
    the raw columns it needs. ``carry`` names raw claim columns (for example
    ``landed_at``) passed through staging into the fact.
    """

    beneficiary_raw: DataFrame
    inpatient_raw: DataFrame
    carrier_raw: DataFrame
    lookup_raw: DataFrame
    carry: list[str] = field(default_factory=list)
    rows_per_task: int = ROWS_PER_TASK

    @classmethod
    def from_tables(cls, tables: RawTables, carry: list[str] | None = None) -> "ClaimsModels":
        return cls(tables.beneficiary_summary, tables.inpatient_claims, tables.carrier_claims,
                   tables.icd9_codes, list(carry or []))

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str,
                 carry: list[str] | None = None) -> "ClaimsModels":
        return cls.from_tables(RawTables(spark, root), carry)

    def with_staged(self, beneficiary_years: DataFrame, inpatient: DataFrame,
                    carrier: DataFrame) -> "ClaimsModels":
        """The same models, built on already-staged (for example stored) tables.

        Raw tables still serve the cheap checks (hot patients, row bounds); every
        model above staging reads the given tables instead of re-typing raw rows.
        """
        other = ClaimsModels(self.beneficiary_raw, self.inpatient_raw, self.carrier_raw,
                             self.lookup_raw, list(self.carry), self.rows_per_task)
        other.__dict__.update(beneficiary_years=beneficiary_years, inpatient=inpatient,
                              carrier=carrier)
        return other

    def with_patients(self, patients: DataFrame) -> "ClaimsModels":
        """The same models on stored current patients, which are counted as they are."""
        other = self.with_staged(self.beneficiary_years, self.inpatient, self.carrier)
        other.__dict__.update(patients=patients, patient_rows_at_most=patients.count())
        return other

    @property
    def spark(self) -> SparkSession:
        return self.inpatient_raw.sparkSession

    @cached_property
    def beneficiary_years(self) -> DataFrame:
        return staging.stage_beneficiary_year(self.beneficiary_raw)

    @cached_property
    def patients(self) -> DataFrame:
        return staging.stage_beneficiaries(self.beneficiary_years)

    @cached_property
    def inpatient(self) -> DataFrame:
        return staging.stage_inpatient(self.inpatient_raw, keep=self.carry)

    @cached_property
    def carrier(self) -> DataFrame:
        return staging.stage_carrier(self.carrier_raw, keep=self.carry)

    @cached_property
    def lookup(self) -> DataFrame:
        return load_diagnosis_lookup(self.lookup_raw)

    @cached_property
    def hot_patients(self) -> DataFrame:
        """Patients named on more claim rows than one join task should hold.

        Counted from the raw patient-id column alone (a cheap columnar scan), before
        staging; the few keys it returns drive the salted patient joins.
        """
        ids = (self.inpatient_raw.select(F.col("desynpuf_id").alias("patient_id"))
               .unionByName(self.carrier_raw.select(F.col("desynpuf_id").alias("patient_id"))))
        counts = key_counts(ids.where(F.col("patient_id").isNotNull()), ["patient_id"])
        return hot_keys(counts, ["patient_id"], self.rows_per_task)

    @cached_property
    def patient_rows_at_most(self) -> int:
        """Raw snapshot rows: an upper bound on current patients, counted without
        reading any column data."""
        return self.beneficiary_raw.count()

    @cached_property
    def fact(self) -> DataFrame:
        return marts.build_claims_fact(self.inpatient, self.carrier, self.patients, self.lookup,
                                       carry=self.carry, hot_patients=self.hot_patients,
                                       patient_rows_at_most=self.patient_rows_at_most)

    @cached_property
    def provider_dim(self) -> DataFrame:
        return marts.build_provider_dim(self.inpatient, self.carrier)

    def date_dim(self) -> DataFrame:
        return marts.build_date_dim(self.spark)

    def bad_fields(self) -> DataFrame:
        return staging.validate_raw_claims(self.beneficiary_raw, self.inpatient_raw,
                                           self.carrier_raw)


def load_diagnosis_lookup(raw: DataFrame) -> DataFrame:
    """The diagnosis lookup as given: code and description as text, repeats kept."""
    return raw.select(F.col("icd9_code").cast("string"), F.col("description").cast("string"))
