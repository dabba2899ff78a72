"""Physical plans: no Python UDFs, filters and projections reach the scan,
and scoring adds no shuffle beyond the deduplication of arrivals."""

import re

import pytest

from cardiolens.plans import intake, patients, rules


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("query", [
    patients.patient_bmi, rules.cohort_linear_risk, rules.rule_roc_auc, intake.intake_rule_risk,
     patients.age_bmi_density,
])
def test_no_python_in_plans(spark, data_dir, query):
    plan = _formatted(query(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_projection_and_filter_reach_the_scan(spark, data_dir):
    plan = _formatted(rules.bmi_status_class(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"ReadSchema: struct<record_id:bigint,height:double,weight:double>", plan)
    assert "IsNotNull(height)" in plan and "IsNotNull(weight)" in plan


def test_rule_chain_shuffles_once_with_hash_aggregation(spark, data_dir):
    plan = _formatted(intake.intake_rule_risk(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 1
    assert "HashAggregate" in plan and "SortAggregate" not in plan
