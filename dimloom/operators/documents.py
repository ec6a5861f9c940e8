"""Loosely structured contract documents as regular rows.

A generator reply should hold one JSON document with a ``header`` object and
seven arrays of records.  Replies arrive in differing envelopes, records use
drifting key spellings, and one bad element must not spoil a section, so
every step parses text with built-in JSON functions:

* Variant (``try_parse_json``) to validate and to read value types; it also
  rejects duplicate keys at any depth;
* ``get_json_object`` / ``from_json`` to ``map<string,string>`` to take the
  text of a sub-document, which keeps the original key order (Variant sorts
  keys).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.operators.keys import assign_surrogate_keys

# Envelope keys that may wrap the document, in priority order.
ENVELOPE_KEYS = ("response", "result", "text", "content", "output", "answer", "message", "data")

# The seven record sections of a document, in workbook order.
SECTIONS = ("data_sets", "source_data", "target_data", "data_dictionary", "mapping", "health_checks", "transformations")

# Header sheet labels, in order; the JSON key is the label's snake form.
HEADER_LABELS = (
    "Document Title", "Project Name", "Module", "Stored Procedure", "Source System",
    "Target System", "Source Table", "Target Table", "Load Strategy", "Author",
    "Created Date", "Version", "Status", "Description", "Dependencies",
    "Execution Frequency", "Estimated Row Volume", "Error Handling",
)

# Sheet name and column headers of each record section.
SHEETS = {
    "data_sets": ("Data Set", (
        "Data Set Name", "Database", "Schema", "Table/View", "Type", "Row Count (Est.)", "Description")),
    "source_data": ("Source Data", (
        "#", "Column Name", "Data Type", "Nullable", "Primary Key", "Description", "Sample Value")),
    "target_data": ("Target Data", (
        "#", "Column Name", "Data Type", "Nullable", "Primary Key", "Unique", "Default", "Column Type",
        "Description", "Sample Value")),
    "data_dictionary": ("Data Dictionary", (
        "#", "Column Name", "Business Name", "Data Type", "Length/Precision", "Nullable",
        "Domain / Valid Values", "Business Definition", "Source System", "Notes")),
    "mapping": ("Mapping", (
        "#", "Source Column", "Source Data Type", "Target Column", "Target Data Type", "Mapping Type",
        "Mapping Rule / Logic", "Join Key", "NULL Handling", "Notes")),
    "health_checks": ("Health Checks", (
        "#", "Check Category", "Check Name", "Check Description", "SQL Query / Validation",
        "Expected Result", "Severity", "Frequency")),
    "transformations": ("Transformation", (
        "#", "Transformation Name", "Target Column", "Source Column(s)", "Transformation Type",
        "Business Rule", "SQL Logic", "NULL Handling", "Edge Cases", "Example Input", "Example Output")),
}

# Rows highlighted in the workbook: (section, header, value compared ignoring case).
FLAGS = (("target_data", "Column Type", "Transformed"), ("mapping", "Mapping Type", "Transformation"))

NOT_JSON, NOT_OBJECT, PAYLOAD_NOT_JSON = "not_json", "not_object", "payload_not_json"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json(text: str | Column) -> Column:
    """True when ``text`` is exactly one JSON value without duplicate keys.

    ``try_parse_json`` rejects bad syntax and duplicate keys but ignores text
    after the first value. Such text would have to close both an array and an
    object that the whole is wrapped in, which no text can.
    """
    t = _c(text)
    return F.coalesce(
        F.try_parse_json(t).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1),
        F.lit(False),
    )


def json_kind(v: Column, path: str = "$") -> Column:
    """Type of the value at ``path`` of a Variant: object, array, string, null, other; NULL if absent."""
    sch = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return (
        F.when(sch.isNull(), F.lit(None))
        .when(sch.startswith("OBJECT"), F.lit("object"))
        .when(sch.startswith("ARRAY"), F.lit("array"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "VOID", F.lit("null"))
        .otherwise(F.lit("other"))
    )


def unwrap_json_envelope(df: DataFrame, col: str = "reply") -> DataFrame:
    """Add ``payload`` (JSON text, key order kept), ``payload_kind`` and ``error`` to each row.

    A JSON string is parsed again.  For an object, the first envelope key
    (in priority order) whose value is a string (parsed again) or an object
    is the payload; with none, the whole object is.  Errors: ``not_json``
    (not exactly one JSON value), ``not_object`` (array, number, boolean or
    null), ``payload_not_json`` (an inner string that is not JSON).

    The text is parsed once; each later step reads a few small columns, so
    the optimizer never has to copy the parse into several expressions.
    """
    text = F.col(col)
    keys = F.array(*[F.lit(k) for k in ENVELOPE_KEYS])
    parsed = df.withColumn("_v", F.try_parse_json(text))
    kinds = F.array(*[json_kind(F.col("_v"), f"$.{k}") for k in ENVELOPE_KEYS])
    typed = parsed.withColumns({"_ok": is_single_json(text), "_top": json_kind(F.col("_v")), "_kinds": kinds})
    # 1-based position of the first envelope key holding a string or an object; 0 if none.
    idx = F.array_position(F.transform("_kinds", lambda k: F.coalesce(k.isin("string", "object"), F.lit(False))), True)
    chosen = typed.withColumn("_idx", idx).withColumn("_kind", F.get(F.col("_kinds"), F.col("_idx") - 1))
    top, has_key = F.col("_top"), F.col("_idx") > 0
    inner = (
        F.when(top == "string", F.try_variant_get(F.col("_v"), "$", "string"))
        .when((top == "object") & has_key,
              F.call_function("get_json_object", text, F.concat(F.lit("$."), F.get(keys, F.col("_idx") - 1))))
        .when(top == "object", text)
    )
    needs_parse = (top == "string") | ((top == "object") & (F.col("_kind") == "string"))
    staged = chosen.withColumns({"_inner": inner, "_needs": F.coalesce(needs_parse, F.lit(False))})
    checked = staged.withColumn("_inner_ok", is_single_json("_inner")).withColumn(
        "_inner_kind", F.when(F.col("_needs"), json_kind(F.try_parse_json("_inner"))).otherwise(F.lit("object"))
    )
    error = (
        F.when(~F.col("_ok"), F.lit(NOT_JSON))
        .when(~F.col("_top").isin("object", "string"), F.lit(NOT_OBJECT))
        .when(F.col("_needs") & ~F.col("_inner_ok"), F.lit(PAYLOAD_NOT_JSON))
    )
    result = checked.withColumn("error", error).select(
        *df.columns,
        F.struct(
            F.when(F.col("error").isNull(), F.col("_inner")).alias("payload"),
            F.when(F.col("error").isNull(), F.col("_inner_kind")).alias("payload_kind"),
            F.col("error"),
        ).alias("_out"),
    )
    # The results leave through a one-row generator: filters on them then
    # stay above it instead of being rewritten into (and re-evaluating) the
    # parse below.
    return result.select(*df.columns, F.inline(F.array("_out")))


def with_object_payload(unwrapped: DataFrame) -> DataFrame:
    """Rows whose payload is a JSON object."""
    return unwrapped.filter(F.col("payload_kind") == "object")


def _elements_as_json(array_text: Column) -> Column:
    """Elements of a JSON array as JSON text: containers keep key order, scalars are re-encoded."""
    raw = F.from_json(array_text, "array<string>")
    typed = F.try_variant_get(F.try_parse_json(array_text), "$", "array<variant>")
    return F.transform(
        F.arrays_zip(raw.alias("raw"), typed.alias("typed")),
        lambda e: F.when(
            F.schema_of_variant(e["typed"]).startswith("OBJECT") | F.schema_of_variant(e["typed"]).startswith("ARRAY"),
            e["raw"],
        ).otherwise(F.to_json(e["typed"])),
    )


def explode_sections(docs: DataFrame, keep: Sequence[str] = ("reply_id",), sections: Sequence[str] = SECTIONS) -> DataFrame:
    """One row per element of each record section: section, 1-based position, element JSON text.

    Keys match exactly; a missing section or one that is not an array gives no rows.
    """
    v = F.col("_pv")
    m = F.from_json("payload", "map<string,string>")
    parts = F.array(*[
        F.when(json_kind(v, f"$.{s}") == "array", F.struct(F.lit(s).alias("section"), _elements_as_json(m[s]).alias("elements")))
        for s in sections
    ])
    return (
        docs.withColumn("_pv", F.try_parse_json("payload"))
        .select(*keep, F.explode(F.array_compact(parts)).alias("_s"))
        .select(*keep, F.col("_s.section").alias("section"), F.posexplode("_s.elements").alias("_p", "element"))
        .select(*keep, "section", (F.col("_p") + 1).alias("position"), "element")
    )


def snake(header: str) -> str:
    """Snake form of a sheet header: lower case, space and '/' to '_', '(' ')' '.' removed."""
    out = header.lower().replace(" ", "_").replace("/", "_")
    for ch in "().":
        out = out.replace(ch, "")
    return out


def snake_col(header: Column) -> Column:
    """``snake`` as a column expression, for headers held in data."""
    return F.regexp_replace(
        F.replace(F.replace(F.lower(header), F.lit(" "), F.lit("_")), F.lit("/"), F.lit("_")), r"[().]", ""
    )


def key_forms(record: Column) -> Column:
    """Record entries with the key forms the matching tiers compare, computed once per record."""
    return F.transform(
        F.map_entries(record),
        lambda e: F.struct(
            e["key"].alias("key"),
            e["value"].alias("value"),
            F.lower(e["key"]).alias("lower"),
            F.replace(F.lower(e["key"]), F.lit(" "), F.lit("_")).alias("underscored"),
            F.replace(F.lower(e["key"]), F.lit("_"), F.lit(" ")).alias("spaced"),
        ),
    )


def resolve_field(forms: Column, header: str | Column, alias: str | None = None) -> Column:
    """Value of ``header`` among a record's ``key_forms``; '' when nothing matches.

    Tiers, first tier with a matching key wins even when its value is null,
    and within a tier the first key in record order: (1) the header exactly;
    (2) its snake form; (3) a key equal to the header ignoring case, or whose
    lower-cased form with spaces as '_' equals the snake form; (4) a key,
    lower-cased with '_' as space, contained in or containing the
    lower-cased header; (5) with ``alias``, a key that equals it once
    lower-cased and without spaces and '_'.
    """
    h = F.lit(header) if isinstance(header, str) else header
    s, low = snake_col(h), F.lower(h)
    tiers = [
        lambda e: e["key"] == h,
        lambda e: e["key"] == s,
        lambda e: (e["lower"] == low) | (e["underscored"] == s),
        lambda e: F.contains(low, e["spaced"]) | F.contains(e["spaced"], low),
    ]
    if alias is not None:
        tiers.append(lambda e: F.replace(e["underscored"], F.lit("_"), F.lit("")) == alias)
    matched = F.coalesce(*[F.get(F.filter(forms, t), 0) for t in tiers])
    return F.coalesce(matched["value"], F.lit(""))


def _by_section(values) -> Column:
    return F.create_map(*[x for section, v in values for x in (F.lit(section), v)])


def resolve_fields(elements: DataFrame, keep: Sequence[str] = ("reply_id",)) -> DataFrame:
    """Fit each section element to its sheet's headers: one row per element with ``cells``.

    The section's headers are looked up as data, so one generic expression
    serves every sheet.  A record that is not an object matches nothing, so
    all its cells are ''.
    """
    sheet = _by_section([(sec, F.lit(name)) for sec, (name, _) in SHEETS.items()])
    headers = _by_section([(sec, F.array(*[F.lit(h) for h in hs])) for sec, (_, hs) in SHEETS.items()])
    return (
        elements.withColumn("_forms", record_forms())
        .select(
            *keep, "section", sheet[F.col("section")].alias("sheet"), "position",
            F.transform(headers[F.col("section")], lambda h: resolve_field(F.col("_forms"), h)).alias("cells"),
        )
    )


def record_forms(element: str = "element") -> Column:
    """``key_forms`` of a section element; NULL if it is not an object."""
    is_object = json_kind(F.try_parse_json(element)) == "object"
    return key_forms(F.from_json(F.when(is_object, F.col(element)), "map<string,string>"))


def resolve_columns(elements: DataFrame, columns: Mapping[str, tuple[str, str]], keep: Sequence[str]) -> DataFrame:
    """One text column for each entry of ``columns``: the element's value of its header, also found by its alias."""
    forms = elements.withColumn("_forms", record_forms())
    return forms.select(*keep, *[resolve_field(F.col("_forms"), header, alias).alias(name) for name, (header, alias) in columns.items()])


# Columns of a mapping table: the sheet's header, and the caller's alias for keys that differ from it too much.
LINEAGE = {
    "mapping_no": ("#", "mappingnumber"),
    "source_column": ("Source Column", "sourcecolumn"),
    "target_column": ("Target Column", "targetcolumn"),
    "mapping_type": ("Mapping Type", "mappingtype"),
    "mapping_rule": ("Mapping Rule / Logic", "mappingrule"),
}


def newest_documents(docs: DataFrame) -> DataFrame:
    """The newest document of each script (``file_id``): latest request, then greatest reply_id."""
    newest = F.max(F.struct("requested_at", "reply_id", "payload")).alias("_d")
    return docs.groupBy("file_id").agg(newest).select("file_id", "_d.*")


def column_lineage(docs: DataFrame, aliases: Mapping[str, tuple[str, str]] = LINEAGE) -> DataFrame:
    """Which source column feeds which target column in every script's newest document."""
    elements = explode_sections(newest_documents(docs), keep=("file_id",), sections=("mapping",))
    return resolve_columns(elements, aliases, keep=("file_id", "position"))


def documentation_backlog(scripts: DataFrame, replies: DataFrame) -> DataFrame:
    """Scripts that need a new document, and why.

    ``scripts`` has file_id, path and modification_time; ``replies`` are
    unwrapped generator replies. A script needs one if none was ever requested
    (``never_requested``), if no reply was usable (``no_usable_reply``) or if it
    changed after its last usable one was requested (``script_changed``).
    """
    usable = F.coalesce(F.col("payload_kind") == "object", F.lit(False))
    answered = replies.groupBy("file_id").agg(
        F.count_distinct(F.when(~usable, F.col("reply_id"))).alias("failed_replies"),
        F.max(F.when(usable, F.col("requested_at"))).alias("documented_at"),
        F.lit(True).alias("_requested"),
    )
    reason = (
        F.when(F.col("_requested").isNull(), "never_requested")
        .when(F.col("documented_at").isNull(), "no_usable_reply")
        .when(F.col("modification_time") > F.col("documented_at"), "script_changed")
    )
    joined = scripts.join(answered, "file_id", "left").withColumn("reason", reason).where("reason IS NOT NULL")
    return joined.select("file_id", "path", "reason", F.coalesce("failed_replies", F.lit(0)).cast("bigint").alias("failed_replies"), "documented_at")


def flag_rows(resolved: DataFrame) -> DataFrame:
    """Mark Target Data rows typed Transformed and Mapping rows typed Transformation, ignoring case."""
    flag = F.lit(False)
    for section, header, value in FLAGS:
        idx = SHEETS[section][1].index(header)
        flag = flag | ((F.col("section") == section) & (F.lower(F.col("cells")[idx]) == value.lower()))
    return resolved.withColumn("flagged", F.coalesce(flag, F.lit(False)))


def unpivot_header(docs: DataFrame, keep: Sequence[str] = ("reply_id",)) -> DataFrame:
    """18 ordered label and value rows from each document's header object ('' when missing)."""
    is_obj = json_kind(F.try_parse_json("payload"), "$.header") == "object"
    header = F.when(is_obj, F.from_json(F.get_json_object("payload", "$.header"), "map<string,string>"))
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("row_no"), F.lit(label).alias("label"),
                 F.coalesce(header[snake(label)], F.lit("")).alias("value"))
        for i, label in enumerate(HEADER_LABELS)
    ])
    return docs.select(*keep, F.inline(pairs))


def clean_cell(c: Column, width: int = 200) -> Column:
    """Cell text for Markdown: newline to space, '|' to '/', cut to ``width`` characters, NULL as ''."""
    return F.substring(F.replace(F.replace(F.coalesce(c, F.lit("")), F.lit("\n"), F.lit(" ")), F.lit("|"), F.lit("/")), 1, width)


def _md_row(cells: Column) -> Column:
    return F.concat(F.lit("| "), F.array_join(cells, " | "), F.lit(" |"))


def render_markdown_tables(rows: DataFrame, doc: str = "sample_id") -> DataFrame:
    """One Markdown text per document: each sheet as a table, sheets in name order.

    Rows are formatted where they are; grouping then only joins short lines,
    first per sheet and then per document.
    """
    rows = rows.dropDuplicates([doc, "sheet", "row_no"])
    header = F.col("row_no") == 1
    lines = rows.select(
        doc, "sheet", "row_no",
        F.when(header, F.concat_ws("\n",
            _md_row(F.transform("cells", lambda c: F.coalesce(c, F.lit("")))),
            _md_row(F.transform("cells", lambda c: F.lit("---"))),
        )).otherwise(_md_row(F.transform("cells", lambda c: clean_cell(c)))).alias("line"),
    )
    sheets = lines.groupBy(doc, "sheet").agg(
        F.array_sort(F.collect_list(F.struct("row_no", "line"))).alias("_lines")
    ).select(
        doc, "sheet",
        F.concat(F.lit("### Sheet: "), F.col("sheet"), F.lit("\n"),
                 F.coalesce(F.nullif(F.array_join(F.col("_lines.line"), "\n"), F.lit("")), F.lit("(empty)"))).alias("text"),
    )
    return sheets.groupBy(doc).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("sheet", "text")))["text"], "\n\n").alias("markdown")
    )


FALLBACK_REFERENCE = "No reference document provided. Use the default structure described above."


def pair_in_turn(left: DataFrame, right: DataFrame, left_id: str, right_id: str) -> DataFrame:
    """(left_id, right_id): ids of ``left`` in ascending order take those of ``right`` in turn, starting over after the last.

    Places in the order come from range partitions and their sizes, so neither
    table is sorted in one task. With an empty ``right``, its id is NULL.
    """
    places = assign_surrogate_keys(right.select(right_id).distinct(), [right_id], "_place")
    total = places.count()
    turn = (F.col("_place") - 1) % max(total, 1) + 1
    return assign_surrogate_keys(left.select(left_id), [left_id], "_place").withColumn("_place", turn).join(places, "_place", "left").select(left_id, right_id)


def fill_template(scripts: DataFrame, template: str, reference: Column | None = None, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """One prompt per script: ``{sql_content}`` first, then ``{reference_content}``, both literal.

    A ``{reference_content}`` token inside a script is replaced too, because
    the script is substituted first.
    """
    ref = F.lit(FALLBACK_REFERENCE) if reference is None else F.coalesce(F.nullif(reference, F.lit("")), F.lit(FALLBACK_REFERENCE))
    prompt = F.replace(F.replace(F.lit(template), F.lit("{sql_content}"), F.col("text")), F.lit("{reference_content}"), ref)
    return scripts.select(*keep, prompt.alias("prompt"))
