"""Each rule of triage, quality, tiers and labels with made-up rows just below, on and just above its thresholds."""

import csv

import pytest
from pyspark.sql import functions as F

from churnkit.functions.columns import churn_label
from churnkit.operators import  risk


def customers_of(spark, columns, rows):
    df = spark.createDataFrame([(f"c{i}", *row) for i, row in enumerate(rows)], f"customer_id string, {columns}")
    return df.withColumn("account_email", F.lit("a"))


def test_triage_rules_in_order(spark):
    # Charges 1 to 9 for the population: the 75th percentile is 7.
    population = customers_of(spark, "MonthlyCharges double", [(float(i),) for i in range(1, 10)])
    rows = [(6, 7.1, "month to month"), (7, 7.1, "month to month"), (6, 7.0, "month to month"),
            (7, 7.1, "two year"), (6, 7.0, "two year"), (7, 7.0, "two year"), (None, None, None)]
    scored = customers_of(spark, "tenure long, MonthlyCharges double, Contract string", rows)
    found = risk.triage(scored, population).orderBy("customer_id").collect()
    assert [r.reason_code for r in found] == [
        "new_price_pressure", "no_commitment", "no_commitment", "price_pressure", "new_customer",
        "general_dissatisfaction", "general_dissatisfaction"]


def test_labels_ignore_case_but_not_blanks(spark):
    texts = ["TRUE", " true", "Non", "non ", "ACTIVE", "churned", "2", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "c string").select(churn_label("c").alias("y")).collect()
    assert [r.y for r in rows] == [1, None, 0, None, 0, 1, None, None, None]


def test_contract_indicators(spark):
    # Made-up accounts: one that tells yearly contracts apart, one whose first value is 'one year', one without any.
    rows = [("a", " Month-to-month"), ("a", "ONE YEAR"), ("a", "two year "), ("a", None), ("a", "month-to-month"),
            ("b", "one year"), ("b", "two year"), ("b", "weekly"), ("c", ""), ("c", None)]
    df = spark.createDataFrame([(a, str(i), 20, 1.0, c) for i, (a, c) in enumerate(rows)],
                               "account_email string, customer_id string, tenure long, MonthlyCharges double, Contract string")
    encoded = risk.encode_contracts(df)
    assert "Contract" not in encoded.columns
    found = {int(r.customer_id) for r in risk.triage_encoded(encoded).where("reason_code = 'no_commitment'").collect()}
    assert found == {0, 3, 4}
