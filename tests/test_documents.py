"""JSON envelope, section and field rules on hand-built replies.

All replies and records below are made up for the tests.
"""

import json

import pytest

from dimloom.operators import documents as DOC


def unwrap(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "reply_id long, reply string")
    rows = DOC.unwrap_json_envelope(df).orderBy("reply_id").collect()
    return [(json.loads(r["payload"]) if r["payload"] is not None else None, r["error"]) for r in rows]


def test_envelope_cases(spark):
    got = unwrap(spark, [
        '{"response": "{\\"a\\":1}"}',
        '{"data": {"a":1}, "result": {"a":2}}',
        '{"response": [1], "text": "{\\"a\\":1}"}',
        '{"header": {}}',
        '{"message": "ok", "data": {"a":1}}',
        '[1]',
        '12',
        'null',
        '{"a":1,"a":2}',
        '{"b":{"a":1,"a":2}}',
        '```json\n{"a":1}\n```',
        '{"a":1} trailing',
        '{"a":1',
        '"{\\"z\\":1,\\"a\\":2}"',
    ])
    assert got == [
        ({"a": 1}, None),
        ({"a": 2}, None),
        ({"a": 1}, None),
        ({"header": {}}, None),
        (None, "payload_not_json"),
        (None, "not_object"),
        (None, "not_object"),
        (None, "not_object"),
        (None, "not_json"),
        (None, "not_json"),
        (None, "not_json"),
        (None, "not_json"),
        (None, "not_json"),
        ({"z": 1, "a": 2}, None),
    ]


def test_payload_keeps_key_order(spark):
    df = spark.createDataFrame([(1, '{"result": {"z": 1, "a": {"y": 2, "b": 3}}}')], "reply_id long, reply string")
    payload = DOC.unwrap_json_envelope(df).first()["payload"]
    assert list(json.loads(payload)) == ["z", "a"]
    assert list(json.loads(payload)["a"]) == ["y", "b"]


def _docs(spark, payloads):
    df = spark.createDataFrame(list(enumerate(payloads)), "reply_id long, reply string")
    return DOC.with_object_payload(DOC.unwrap_json_envelope(df))


def test_explode_sections_keeps_order_and_skips_non_arrays(spark):
    docs = _docs(spark, [json.dumps({
        "mapping": [{"b": 1, "a": 2}, "text", 3, None],
        "data_sets": {"not": "an array"},
        "Mapping": [1],
    })])
    rows = DOC.explode_sections(docs).orderBy("section", "position").collect()
    assert [(r["section"], r["position"]) for r in rows] == [("mapping", i) for i in (1, 2, 3, 4)]
    assert [json.loads(r["element"]) for r in rows] == [{"b": 1, "a": 2}, "text", 3, None]
    assert list(json.loads(rows[0]["element"])) == ["b", "a"]


def _resolve(spark, section, record):
    docs = _docs(spark, [json.dumps({section: [record]})])
    return DOC.resolve_fields(DOC.explode_sections(docs)).first()["cells"]


def test_field_tiers(spark):
    cells = _resolve(spark, "transformations", {"source_columns": "a, b"})
    assert cells[DOC.SHEETS["transformations"][1].index("Source Column(s)")] == "a, b"
    cells = _resolve(spark, "source_data", {"DATA TYPE": "int"})
    assert cells[DOC.SHEETS["source_data"][1].index("Data Type")] == "int"
    cells = _resolve(spark, "target_data", {"is_unique": True})
    assert cells[DOC.SHEETS["target_data"][1].index("Unique")] == "true"
    cells = _resolve(spark, "data_sets", {"table_name": "t"})
    assert cells[DOC.SHEETS["data_sets"][1].index("Table/View")] == ""
    cells = _resolve(spark, "mapping", {"Notes": None, "notes": "x"})
    assert cells[DOC.SHEETS["mapping"][1].index("Notes")] == ""


def test_non_object_record_is_blank(spark):
    assert set(_resolve(spark, "mapping", "just text")) == {""}


def test_unpivot_header(spark):
    docs = _docs(spark, [json.dumps({"header": {"document_title": "T", "version": 2, "status": None, "Author": "x"}}),
                         json.dumps({"header": "not an object"})])
    rows = DOC.unpivot_header(docs).orderBy("reply_id", "row_no").collect()
    first = {r["label"]: r["value"] for r in rows if r["reply_id"] == 0}
    assert len(rows) == 36
    assert first["Document Title"] == "T" and first["Version"] == "2"
    assert first["Status"] == "" and first["Author"] == ""
    assert {r["value"] for r in rows if r["reply_id"] == 1} == {""}


def test_flag_rows(spark):
    docs = _docs(spark, [json.dumps({
        "target_data": [{"column_type": "TRANSFORMED"}, {"column_type": "1:1 Mapping"}],
        "mapping": [{"mapping_type": "transformation"}],
    })])
    flagged = DOC.flag_rows(DOC.resolve_fields(DOC.explode_sections(docs))).orderBy("section", "position").collect()
    assert [(r["section"], r["flagged"]) for r in flagged] == [
        ("mapping", True), ("target_data", True), ("target_data", False)]


def test_markdown_rendering(spark):
    rows = [
        (1, "B", 1, ["h1", None]), (1, "B", 2, ["x\ny", "a|b"]), (1, "B", 3, ["z" * 250]),
        (1, "A", 1, ["only"]),
    ]
    df = spark.createDataFrame(rows, "sample_id long, sheet string, row_no int, cells array<string>")
    md = DOC.render_markdown_tables(df).first()["markdown"]
    assert md == (
        "### Sheet: A\n| only |\n| --- |\n\n"
        "### Sheet: B\n| h1 |  |\n| --- | --- |\n| x y | a/b |\n| " + "z" * 200 + " |"
    )


def test_fill_template_is_literal_and_ordered(spark):
    df = spark.createDataFrame([(1, "select '{reference_content}' -- {x}", None)], "file_id long, text string, error string")
    got = DOC.fill_template(df, "A {sql_content} B {reference_content}").first()["prompt"]
    fb = DOC.FALLBACK_REFERENCE
    assert got == f"A select '{fb}' -- {{x}} B {fb}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolution_matches_plain_python_on_every_record(spark, scale):
    from conftest import data_dir

    import brute
    from dimloom.jobs import documents as J

    elements = DOC.explode_sections(J._docs(spark, data_dir(scale)))
    got = DOC.resolve_fields(elements, keep=("reply_id", "element")).select("section", "cells", "element").collect()
    assert got
    for r in got:
        parsed = json.loads(r["element"], object_pairs_hook=lambda pairs: pairs)
        headers = DOC.SHEETS[r["section"]][1]
        for h, cell in zip(headers, r["cells"]):
            want = brute.resolve(parsed, h)
            if want is None:
                assert cell == "", (h, r["element"])
            elif isinstance(want, str):
                assert cell == want, (h, r["element"])
            else:
                assert json.loads(cell) == json.loads(json.dumps(want, default=dict)) or \
                    json.loads(cell) == _plain(want), (h, cell, want)


def _plain(v):
    """Pairs lists (kept for key order) back to plain JSON values."""
    if isinstance(v, list) and all(isinstance(p, tuple) and len(p) == 2 for p in v):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unwrap_matches_plain_python_on_every_reply(spark, scale):
    from collections import Counter

    from conftest import data_dir

    import brute
    from dimloom.sources.tables import read_table

    replies = read_table(spark, data_dir(scale), "mapping_replies")
    got = DOC.unwrap_json_envelope(replies).select("reply_id", "reply", "payload", "error").collect()

    def canon(payload_value):
        return json.dumps(payload_value)

    want = Counter()
    have = Counter()
    for r in got:
        value, error = brute.unwrap(r["reply"])
        want[(r["reply_id"], None if error else canon(value), error)] += 1
        parsed = None if r["payload"] is None else brute._strict(r["payload"])
        have[(r["reply_id"], None if r["error"] else canon(parsed), r["error"])] += 1
    assert have == want
