"""Sinks and jobs without a SQL statement: round trips, structure and accuracy checks."""

import json

from conftest import data_dir

from dimloom.jobs import contract, customer, documents, refresh
from dimloom.operators import documents as DOC
from dimloom.operators.contract import verify_document_columns
from dimloom.sources.documents import save_workbooks, write_contract
from dimloom.workspace import new_work_dir


def _docs(spark, payloads):
    df = spark.createDataFrame(list(enumerate(payloads)), "reply_id long, reply string")
    return DOC.with_object_payload(DOC.unwrap_json_envelope(df))


# A made-up generator document.
DOC_A = {
    "header": {"document_title": "Customer load", "version": 1},
    "target_data": [{"Column Name": "CustomerKey"}, {"column_name": "full_name"}, {"column_name": "shoe_size"}],
    "mapping": [{"mapping_type": "Transformation", "notes": "line\nbreak | pipe"}],
}


def test_contract_round_trip_keeps_value_and_key_order(spark):
    payloads = [json.dumps(DOC_A), json.dumps({"z": [1, {"b": 2, "a": "x\ny"}], "a": None})]
    docs = _docs(spark, payloads)
    back = {r["reply_id"]: r["document"] for r in write_contract(docs, new_work_dir(spark, "test-contract")).collect()}
    for i, p in enumerate(payloads):
        assert json.loads(back[i]) == json.loads(p)
        assert list(json.loads(back[i])) == list(json.loads(p))


def test_workbook_rows(spark):
    rows = save_workbooks(_docs(spark, [json.dumps(DOC_A)]), new_work_dir(spark, "test-workbook")).collect()
    by_sheet = {}
    for r in rows:
        by_sheet.setdefault(r["sheet"], []).append(r)
    assert len(by_sheet["Header"]) == 18
    assert len(by_sheet) == 8
    target = sorted(by_sheet["Target Data"], key=lambda r: r["row_no"])
    assert target[0]["cells"] == list(DOC.SHEETS["target_data"][1])
    assert [r["cells"][1] for r in target[1:]] == ["CustomerKey", "full_name", "shoe_size"]


def test_verify_document_columns_lists_missing_and_invented(spark):
    docs = _docs(spark, [json.dumps(DOC_A), '{"header": {}}'])
    resolved = DOC.resolve_fields(DOC.explode_sections(docs, sections=("target_data",)))
    real = ["customer_key", "customer_id", "full_name"]
    r, untargeted = verify_document_columns(docs, resolved, real).orderBy("reply_id").collect()
    assert (untargeted["documented_columns"], untargeted["missing"], untargeted["invented"]) == (0, real, [])
    assert r["missing"] == ["customer_id"]
    assert r["invented"] == ["shoesize"]
    assert r["documented_columns"] == 3


def test_approx_profile_is_close_and_exact_when_small(spark):
    from dimloom.sources.tables import read_table
    from dimloom.spec import CUSTOMER
    from pyspark.sql import functions as F

    d = data_dir("sf0.01")
    snaps = read_table(spark, d, "crm_snapshots")
    exact = snaps.agg(*[F.count_distinct(c).alias(c) for c in CUSTOMER.source_names]).first()
    for r in contract.approx_profile_columns(spark, d).collect():
        want = exact[r["column_name"]]
        if want <= 100:
            assert r["distinct_estimate"] == want
        else:
            assert abs(r["distinct_estimate"] - want) <= 0.05 * want


def test_measure_data_contract_saves_every_section(spark):
    d = data_dir("sf0.001")
    saved = {r["section"]: r["rows"] for r in contract.measure_data_contract(spark, d).collect()}
    assert saved == {
        "data_sets": 4,
        "columns": 45,
        "data_dictionary": 25,
        "mapping": 25,
        "transformations": contract.transformation_examples(spark, d).count(),
    }


def test_generate_mapping_workbook_covers_every_usable_reply(spark):
    d = data_dir("sf0.001")
    rows = documents.generate_mapping_workbook(spark, d)
    usable = documents._docs(spark, d).count()
    assert rows.filter("sheet = 'Header'").count() == 18 * usable


def test_extract_verdicts_agree_with_quarantine(spark):
    d = data_dir("sf0.01")
    refused = {r["extract_id"] for r in customer.extract_verdicts(spark, d).collect() if not r["accepted"]}
    offending = {r["extract_id"] for r in refresh.quarantine_invalid_rows(spark, d).collect()}
    assert refused == offending


def test_upload_folder_intake(spark, tmp_path):
    """Files made up for the test: a BOM, invalid UTF-8, odd suffixes and an empty script."""
    from dimloom.sources.tables import read_binary_files, scan_text_files

    files = {
        "a.sql": "﻿select 1;\r\n".encode("utf-8"),
        "b.SQL": b"\xff\xfe bad bytes",
        "c.Sql": b"",
        "ü 100%25 #1.sql": b"",
        "d.sql.bak": b"select 2;",
        "e.txt": b"select 3;",
        "f": b"select 4;",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    got = {r["path"].rsplit("/", 1)[-1]: (r["text"], r["error"])
           for r in scan_text_files(read_binary_files(spark, str(tmp_path))).collect()}
    assert got == {
        "a.sql": ("﻿select 1;\r\n", None),
        "b.SQL": (None, "invalid_utf8"),
        "c.Sql": ("", None),
        "ü 100%25 #1.sql": ("", None),
    }
