"""Raw input tables of the warehouse, read from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "beneficiary_summary", "inpatient_claims", "carrier_claims", "icd9_codes",
    "landing_files", "landed_objects", "lookup_releases",
)


@dataclass(frozen=True)
class RawTables:
    """The registered raw tables: patient snapshots, claims, lookup and deliveries.

    Reads are lazy; Catalyst prunes each scan to the columns a model uses and pushes
    key filters into the Parquet reader.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def beneficiary_summary(self) -> DataFrame:
        return self.table("beneficiary_summary")

    @property
    def inpatient_claims(self) -> DataFrame:
        return self.table("inpatient_claims")

    @property
    def carrier_claims(self) -> DataFrame:
        return self.table("carrier_claims")

    @property
    def icd9_codes(self) -> DataFrame:
        return self.table("icd9_codes")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def landed_objects(self) -> DataFrame:
        return self.table("landed_objects")

    @property
    def lookup_releases(self) -> DataFrame:
        return self.table("lookup_releases")
