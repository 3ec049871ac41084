"""Evidence per run, statement templates by name, and the order of the variance report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ledgerflow.operators.statements import template
from ledgerflow.plans import reports


def test_templates_by_name():
    assert [line.key for line in template("income_statement")][-1] == "net_income"
    assert all(line.detail for line in template("balance_sheet", details_only=True))
    assert len(template("balance_sheet")) == 23
    with pytest.raises(ValueError, match="cash_flow"):
        template("cash_flow")


def test_flagged_and_large_variances_come_first(spark, data_dir):
    rows = reports.budget_variance(spark, os.path.join(data_dir, "sf0.001")).collect()
    order = [(not r["is_flagged"], -abs(r["variance"])) for r in rows]
    assert rows and order == sorted(order)
