"""How often the larger steps sort, hash and read the ledger, seen from Spark's plans."""

from __future__ import annotations

from ledgerflow.functions.packing import pack, unpack
from ledgerflow.operators import lineage
from ledgerflow.operators.normalise import GL
from ledgerflow.sources.schemas import PLATFORM_SCHEMAS, raw_schema


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_rows(spark):
    return spark.createDataFrame([], raw_schema("raw_gl_detail")), spark.createDataFrame([], PLATFORM_SCHEMAS["sync_run"])


def test_latest_versions_sort_landed_rows_once(spark):
    raw, _ = no_rows(spark)
    assert plan_of(GL.latest_raw(raw, GL.key)).count("Sort [") == 1


def test_source_fields_are_sorted_as_one_string(spark):
    plan = plan_of(GL.latest_raw(no_rows(spark)[0], GL.key))
    (order,) = [line for line in plan.splitlines() if "Sort [" in line]
    assert "_fields" in order and "ACCOUNTTITLE" not in order


def test_packed_texts_come_back_and_keep_their_order(spark):
    # Made-up texts with control characters, to try the escapes.
    texts = [None, "", "\x00", "\x00\x01", "\x01", "\x01\x01", "\x01\x02", "\x02", "a", "a\x00b", "ab", "é"]
    rows = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    packed = pack(rows, ["a", "b"], "both")
    found = [tuple(r) for r in unpack(packed.orderBy("both").coalesce(1), ["a", "b"], "both").collect()]
    assert found == [(a, b) for a in texts for b in texts]


def test_source_checksums_stay_out_of_the_shuffle(spark):
    plan = plan_of(lineage.gl_with_checksum(*no_rows(spark)))
    assert "sha2(" in plan and plan.rindex("sha2(") < plan.index("Exchange hashpartitioning(tenant_id")
