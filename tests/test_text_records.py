"""Exported text files with broken lines: good lines load, broken ones are quarantined."""

from __future__ import annotations

import csv
import json
import os

import pytest

from ledgerflow.operators import normalise as N
from ledgerflow.plans import ledger
from ledgerflow.sources.readers import read_text_records
from ledgerflow.sources.schemas import RAW_FIELDS

# Made-up records; the broken lines are cut or damaged on purpose.
VENDORS = [{"VENDORID": "V1", "NAME": ' Söhne, "A" & B ', "STATUS": ""}, {"VENDORID": "V2"}, {"NAME": "without an id"}]


@pytest.fixture(params=["json", "csv"])
def files(request, tmp_path):
    folder = tmp_path / "tenant_id=t1" / "connection_id=c1" / "run_id=007" / "extracted_at=2024-01-02 03%3A04%3A05"
    folder.mkdir(parents=True)
    with open(folder / f"page.{request.param}", "w", encoding="utf-8", newline="") as file:
        if request.param == "json":
            file.writelines(json.dumps(v, ensure_ascii=False) + "\n" for v in VENDORS)
            file.write('{"VENDORID": "V3", "NAME": "cut of\nnot a record\n')
        else:
            names = RAW_FIELDS["raw_vendor"]
            csv.writer(file, lineterminator="\n").writerow(names)
            for v in VENDORS:
                file.write(",".join("" if v.get(n) is None else '"' + v[n].replace('"', '""') + '"' for n in names) + "\n")
            file.write("1,V3,cut off\nnot a record\n")
    return request.param, str(tmp_path)


def test_quarantine_lists_broken_lines_with_a_reason(spark, files, data_dir):
    file_format, path = files
    root = os.path.join(data_dir, "sf0.001")
    records = read_text_records(spark, path, "raw_vendor", file_format)
    found = ledger.bad_record_quarantine(spark, root, {"raw_vendor": records}).exceptAll(ledger.bad_record_quarantine(spark, root))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("raw_vendor", "t1", "007", "", "malformed_record"), ("raw_vendor", "t1", "007", "", "malformed_record"),
        ("raw_vendor", "t1", "007", "", "missing_id")]
    balances = read_text_records(spark, path, "raw_trial_balance", file_format)
    assert {r["reason"] for r in N.rejected_rows(balances, "raw_trial_balance").collect()} == {"malformed_record"}
