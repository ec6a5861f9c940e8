"""Jobs over generator replies, uploaded scripts and sample workbooks."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.jobs.refresh import refreshed
from dimloom.operators import documents as DOC
from dimloom.operators.contract import disproved_claims
from dimloom.sources import tables as TB
from dimloom.sources.tables import read_table
from dimloom.workspace import new_work_dir

REPLIES = "mapping_replies"
SCRIPTS = "script_files"
LAYOUTS = "layout_samples"


def default_template() -> str:
    return resources.files("dimloom.templates").joinpath("mapping_prompt.txt").read_text(encoding="utf-8")


def _unwrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOC.unwrap_json_envelope(read_table(spark, data_dir, REPLIES), "reply")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOC.with_object_payload(_unwrapped(spark, data_dir))


def unwrap_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return _unwrapped(spark, data_dir).select("reply_id", "payload", "error")


def explode_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOC.explode_sections(_docs(spark, data_dir))


def resolve_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every section element fitted to its sheet's fixed headers, as strings."""
    return DOC.resolve_fields(DOC.explode_sections(_docs(spark, data_dir)))


def flag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = DOC.resolve_fields(
        DOC.explode_sections(_docs(spark, data_dir), sections=("target_data", "mapping"))
    )
    return DOC.flag_rows(resolved).select("reply_id", "section", "position", "flagged")


def unpivot_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOC.unpivot_header(_docs(spark, data_dir))


def render_markdown_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOC.render_markdown_tables(read_table(spark, data_dir, LAYOUTS))


def scan_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded scripts kept by suffix and size, decoded as UTF-8."""
    return TB.scan_text_files(read_table(spark, data_dir, SCRIPTS))


def fill_template(spark: SparkSession, data_dir: str) -> DataFrame:
    scripts = scan_text_files(spark, data_dir).filter(F.col("error").isNull())
    return DOC.fill_template(scripts, default_template())


def envelope_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _unwrapped(spark, data_dir).groupBy(
        "procedure_name", F.coalesce(F.col("error"), F.lit("ok")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("replies"))


def latest_reply_per_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    top = F.max(F.struct("requested_at", "reply_id", "file_id"))
    return _docs(spark, data_dir).groupBy("procedure_name").agg(top.alias("_t")).select(
        "procedure_name", F.col("_t.reply_id").alias("reply_id"), F.col("_t.file_id").alias("file_id"),
        F.col("_t.requested_at").alias("requested_at"),
    )


def verify_document_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target columns each customer-load document lists, against the dimension's real columns."""
    from dimloom.operators.contract import verify_document_columns as verify
    from dimloom.spec import CUSTOMER

    # A reply stored twice is one document.
    docs = _docs(spark, data_dir).filter(F.col("procedure_name") == "usp_LoadDimCustomer").dropDuplicates(["reply_id"])
    resolved = DOC.resolve_fields(DOC.explode_sections(docs, keep=("reply_id",), sections=("target_data",)))
    return verify(docs, resolved, CUSTOMER.dimension_columns)


def verify_document_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims about the customer dimension's columns (never NULL, unique, primary key) that its rows disprove."""
    docs = _docs(spark, data_dir).filter(F.col("procedure_name") == "usp_LoadDimCustomer").dropDuplicates(["reply_id"])
    elements = DOC.explode_sections(docs, sections=("target_data",))
    return disproved_claims(elements, refreshed(spark, data_dir, "verify_document_claims").current_dimension())


def generate_mapping_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-sheet workbook rows per reply, saved with the document; the sheets read back."""
    from dimloom.sources.documents import save_workbooks

    docs = _docs(spark, data_dir)
    root = new_work_dir(spark, "mapping_workbooks")
    return save_workbooks(docs, root)


def write_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    from dimloom.sources.documents import write_contract as write

    root = new_work_dir(spark, "contracts")
    return write(_docs(spark, data_dir), root)


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target columns of every mapping row in each script's newest document."""
    return DOC.column_lineage(_docs(spark, data_dir))


def documentation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded scripts without an up-to-date mapping document."""
    scripts = TB.scan_text_files(read_table(spark, data_dir, SCRIPTS), keep=("modification_time",)).filter(F.col("error").isNull())
    return DOC.documentation_backlog(scripts, _unwrapped(spark, data_dir))


# A short prompt: the layout to follow, then the script.
LAYOUT_TEMPLATE = "{reference_content}\n{sql_content}"


def prompts_with_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prompt for each uploaded script, with a sample workbook as its layout; the samples take turns."""
    scripts = scan_text_files(spark, data_dir).filter(F.col("error").isNull())
    layouts = read_table(spark, data_dir, LAYOUTS)
    pairs = DOC.pair_in_turn(scripts, layouts, "file_id", "sample_id")
    chosen = scripts.join(pairs, "file_id").join(DOC.render_markdown_tables(layouts), "sample_id", "left")
    return DOC.fill_template(chosen, LAYOUT_TEMPLATE, F.col("markdown"), keep=("file_id", "sample_id"))
