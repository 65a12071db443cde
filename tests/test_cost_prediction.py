"""The patient cost prediction finds costly patients and never looks at the predicted year."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimsmith.plans import analytics
from claimsmith.plans.models import ClaimsModels


def test_costly_patients_are_found_from_earlier_years_alone(spark):
    m = ClaimsModels.from_dir(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    got = analytics.predict_patient_cost(m.inpatient, m.carrier).toPandas()
    got = got.sort_values(["predicted_gross", "patient_id"], ascending=[False, True])
    assert got.actual_gross.head(len(got) // 10).sum() >= 0.25 * got.actual_gross.sum()
    assert 0.5 <= got.predicted_gross.sum() / got.actual_gross.sum() <= 2 and got.predicted_gross.min() >= 0

    earlier = [t.where(F.year("claims_start_date") < 2010) for t in (m.inpatient, m.carrier)]
    again = analytics.predict_patient_cost(*earlier).toPandas().set_index("patient_id")
    difference = got.set_index("patient_id").predicted_gross - again.predicted_gross
    assert len(again) == len(got) and difference.abs().max() < 1e-6 and (again.actual_gross == 0).all()
