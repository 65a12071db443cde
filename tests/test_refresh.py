"""The whole refresh: a second run into the same warehouse gives the same rows and
lands nothing new."""

from __future__ import annotations

import os

from claimsmith.plans import warehouse
from claimsmith.plans.models import ClaimsModels
from claimsmith.schemas import FACT_COLUMNS
from claimsmith.sources.tables import RawTables


def test_gold_table_of_a_fact_without_rows(spark, sf001, scratch):
    wh = warehouse.Warehouse(f"{scratch}/wh")
    tables = RawTables(spark, sf001)
    models = ClaimsModels(tables.beneficiary_summary, tables.inpatient_claims.where("false"),
                          tables.carrier_claims.where("false"), tables.icd9_codes)
    warehouse.write_fact(models, wh)
    warehouse.build_provider_dim(models, wh)
    warehouse.build_date_dim(models, wh)
    warehouse.name_gold_tables(models, wh, "gold_empty")
    assert spark.table("gold_empty.fct_medical_claims").columns == FACT_COLUMNS
    assert spark.table("gold_empty.fct_medical_claims").isEmpty()


def test_the_fact_reads_the_stored_patients(spark, scratch):
    """The latest snapshot of each patient is picked once, when the silver tables are stored."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    stored = warehouse.store_silver(ClaimsModels.from_dir(spark, folder), warehouse.Warehouse(scratch))
    assert [path.rsplit("/", 2)[-2] for path in stored.patients.inputFiles()][:1] == ["stg_beneficiaries"]
    assert stored.patient_rows_at_most == stored.patients.count()
