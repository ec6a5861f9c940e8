"""DuckDB statements of what the jobs return, over views named like the input tables.

They are tests of the jobs: each statement is written from the rules of the
job, not from its Spark plan.  Jobs whose result depends on processing time,
files written, or estimates have no statement here.
"""

from __future__ import annotations

# Text limits of the staging table, counted in UTF-16 code units.
LIMITS = {
    "customer_id": 20, "first_name": 100, "last_name": 100, "email": 256, "phone": 50,
    "gender": 10, "marital_status": 20, "address_line1": 256, "address_line2": 256, "city": 100,
    "state_province": 100, "postal_code": 20, "country": 100, "account_status": 20,
    "preferred_contact_method": 50,
}
COPIED17 = [
    "first_name", "last_name", "email", "phone", "date_of_birth", "gender", "marital_status",
    "address_line1", "address_line2", "city", "state_province", "postal_code", "country",
    "annual_income", "total_purchase_amount", "account_open_date", "account_status",
]
TRACKED_TEXT = [
    "first_name", "last_name", "email", "phone", "gender", "marital_status", "address_line1",
    "city", "state_province", "country", "account_status",
]
TRACKED_MONEY = ["annual_income", "total_purchase_amount"]
SOURCE20 = [
    "customer_id", "first_name", "last_name", "email", "phone", "date_of_birth", "gender",
    "marital_status", "address_line1", "address_line2", "city", "state_province", "postal_code",
    "country", "annual_income", "total_purchase_amount", "account_open_date", "account_status",
    "preferred_contact_method", "last_modified_date",
]
DIM = [
    "customer_key", "customer_id", "first_name", "last_name", "full_name", "email", "phone",
    "date_of_birth", "age", "gender", "marital_status", "address_line1", "address_line2", "city",
    "state_province", "postal_code", "country", "annual_income", "income_category",
    "total_purchase_amount", "customer_segment", "account_open_date", "account_status", "is_active",
    "load_date",
]


def u16(c: str) -> str:
    return rf"(length({c}) + length(regexp_replace({c}, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')))"


def norm(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


TOO_LONG = "(" + " OR ".join(f"coalesce({u16(c)} > {n}, false)" for c, n in LIMITS.items()) + ")"


def derived(p: str, as_of: str) -> dict[str, str]:
    """Derived columns of a row aliased ``p`` at the date ``as_of``."""
    n = f"(year({as_of}) - year({p}.date_of_birth))"
    return {
        "full_name": f"trim(concat_ws(' ', {p}.first_name, {p}.last_name), ' ')",
        "age": (f"CASE WHEN {p}.date_of_birth IS NULL OR {p}.date_of_birth > {as_of} THEN NULL "
                f"ELSE CAST({n} - CASE WHEN CAST({p}.date_of_birth + to_years(CAST({n} AS INTEGER)) AS DATE) > {as_of} "
                f"THEN 1 ELSE 0 END AS INTEGER) END"),
        "income_category": (f"CASE WHEN {p}.annual_income IS NULL THEN 'Unknown' WHEN {p}.annual_income < 30000 THEN 'Low' "
                            f"WHEN {p}.annual_income < 75000 THEN 'Medium' WHEN {p}.annual_income < 150000 THEN 'High' "
                            f"ELSE 'Very High' END"),
        "customer_segment": (f"CASE WHEN {p}.total_purchase_amount IS NULL THEN 'Unknown' "
                             f"WHEN {p}.total_purchase_amount < 1000 THEN 'Bronze' WHEN {p}.total_purchase_amount < 10000 THEN 'Silver' "
                             f"WHEN {p}.total_purchase_amount < 50000 THEN 'Gold' ELSE 'Platinum' END"),
        "is_active": f"coalesce(upper(rtrim({p}.account_status, ' ')) = 'ACTIVE', false)",
    }


def history(mode: str = "tracked") -> str:
    """CTEs of the load history: ext (per extract), loads, staged, facts, dim_after (per load), final."""
    if mode == "tracked":
        change = " OR ".join(
            [f"lag(coalesce({norm(c)}, '')) OVER w <> coalesce({norm(c)}, '')" for c in TRACKED_TEXT]
            + [f"lag(coalesce({c}, 0)) OVER w <> coalesce({c}, 0)" for c in TRACKED_MONEY]
        )
    else:
        change = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in COPIED17)
    exact_vs_written = " OR ".join(f"p.{c} IS DISTINCT FROM f.{c}" for c in COPIED17)
    ref_vs_written = " OR ".join(
        [f"coalesce({norm('p.' + c)}, '') <> coalesce({norm('f.' + c)}, '')" for c in TRACKED_TEXT]
        + [f"coalesce(p.{c}, 0) <> coalesce(f.{c}, 0)" for c in TRACKED_MONEY]
    )
    d = derived("r", "CAST(r.as_of AS DATE)")
    dim_cols = []
    for c in DIM:
        if c == "customer_key":
            dim_cols.append("kk.customer_key")
        elif c == "customer_id":
            dim_cols.append("f.dim_id AS customer_id")
        elif c == "load_date":
            dim_cols.append("r.as_of AS load_date")
        elif c in d:
            dim_cols.append(f"{d[c]} AS {c}")
        else:
            dim_cols.append(f"r.{c}")
    return f"""
WITH src AS (SELECT *, {norm('customer_id')} AS k, {TOO_LONG} AS too_long FROM crm_snapshots),
ext AS (
  SELECT extract_id, min(extracted_at) AS extracted_at, count(*) AS n_rows,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
         count(*) FILTER (WHERE too_long) AS too_long_rows,
         count(k) - count(DISTINCT k) AS dup_rows
  FROM src GROUP BY extract_id),
loads AS (
  SELECT extract_id, extracted_at AS as_of, row_number() OVER (ORDER BY extract_id) AS ord
  FROM ext WHERE null_keys = 0 AND too_long_rows = 0 AND dup_rows = 0),
staged AS (SELECT s.*, l.ord, l.as_of FROM src s JOIN loads l USING (extract_id)),
f0 AS (
  SELECT *, lag(ord) OVER w AS prev_ord, lead(ord) OVER w AS next_ord,
         first_value(customer_id) OVER w AS dim_id, min(ord) OVER (PARTITION BY k) AS first_ord,
         CASE WHEN lag(ord) OVER w IS NULL THEN 'INSERT' WHEN {change} THEN 'UPDATE' ELSE 'UNCHANGED' END AS action
  FROM staged WINDOW w AS (PARTITION BY k ORDER BY ord)),
f1 AS (
  SELECT *,
    max(CASE WHEN action <> 'UNCHANGED' THEN ord END) OVER (PARTITION BY k ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS written_ord,
    max(CASE WHEN action <> 'UNCHANGED' THEN ord END) OVER (PARTITION BY k ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_written_ord
  FROM f0),
kk AS (SELECT k, row_number() OVER (ORDER BY first_ord, k) AS customer_key FROM (SELECT DISTINCT k, first_ord FROM f1)),
facts AS (
  SELECT f.extract_id, f.ord, f.next_ord, f.k, f.customer_id AS source_customer_id, f.action,
         CASE WHEN f.prev_ord IS NULL THEN NULL ELSE ({ref_vs_written}) END AS changed,
         CASE WHEN f.prev_ord IS NULL THEN NULL ELSE ({exact_vs_written}) END AS changed_exact,
         {', '.join(dim_cols)}
  FROM f1 f JOIN staged r ON r.k = f.k AND r.ord = f.written_ord
  JOIN kk ON kk.k = f.k
  LEFT JOIN staged p ON p.k = f.k AND p.ord = f.prev_written_ord),
dim_after AS (
  SELECT l.extract_id AS load_extract_id, l.ord AS load_ord,
         CASE WHEN l.ord = facts.ord THEN facts.action ELSE 'RETAINED' END AS load_action, facts.*
  FROM facts JOIN loads l ON l.ord >= facts.ord AND l.ord < coalesce(facts.next_ord, 1000000000)),
final AS (SELECT * FROM facts WHERE next_ord IS NULL)
"""


HIST = history("tracked")
HIST_EXACT = history("exact")
DIM_LIST = ", ".join(DIM)
SNAP_DERIVED = derived("s", "CAST(s.extracted_at AS DATE)")

FULL_NAME = f"SELECT extract_id, customer_id, {SNAP_DERIVED['full_name']} AS full_name FROM crm_snapshots s"
AGE_YEARS = f"SELECT extract_id, customer_id, {SNAP_DERIVED['age']} AS age FROM crm_snapshots s"
INCOME_CATEGORY = f"SELECT extract_id, customer_id, {SNAP_DERIVED['income_category']} AS income_category FROM crm_snapshots s"
CUSTOMER_SEGMENT = f"SELECT extract_id, customer_id, {SNAP_DERIVED['customer_segment']} AS customer_segment FROM crm_snapshots s"
IS_ACTIVE = f"SELECT extract_id, customer_id, {SNAP_DERIVED['is_active']} AS is_active FROM crm_snapshots s"
DERIVE_DIMENSION_COLUMNS = (
    "SELECT extract_id, customer_id, "
    + ", ".join(f"{SNAP_DERIVED[c]} AS {c}" for c in ["full_name", "age", "income_category", "customer_segment", "is_active"])
    + " FROM crm_snapshots s"
)
MAP_COLUMNS = "SELECT extract_id, customer_id, " + ", ".join(COPIED17) + " FROM crm_snapshots"
SCAN_TABLE = "SELECT extract_id, " + ", ".join(SOURCE20) + " FROM crm_snapshots"
APPLY_DEFAULTS = "SELECT extract_id, customer_id, account_status, extracted_at AS last_modified_date FROM crm_snapshots"
ENFORCE_NOT_NULL = "SELECT extract_id, " + ", ".join(SOURCE20) + " FROM crm_snapshots WHERE customer_id IS NULL"
CONFORM_SCHEMA = (
    "SELECT extract_id, customer_id, errors FROM (SELECT extract_id, customer_id, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN coalesce({u16(c)} > {n}, false) THEN '{c}' END" for c, n in LIMITS.items())
    + "], lambda x: x IS NOT NULL)) AS errors FROM crm_snapshots) WHERE len(errors) > 0"
)
ENFORCE_UNIQUE = f"""
SELECT extract_id, {norm('customer_id')} AS key_norm, count(*) AS rows, list_sort(list(DISTINCT customer_id)) AS spellings
FROM crm_snapshots WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""
QUARANTINE_INVALID_ROWS = f"""
WITH s AS (SELECT *, {norm('customer_id')} AS k FROM crm_snapshots),
d AS (SELECT extract_id, k FROM s WHERE k IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1),
r AS (
  SELECT s.extract_id, s.customer_id, list_sort(list_filter([
    CASE WHEN d.k IS NOT NULL THEN 'duplicate_key' END,
    CASE WHEN s.customer_id IS NULL THEN 'null_key' END,
    CASE WHEN {TOO_LONG} THEN 'too_long' END], lambda x: x IS NOT NULL)) AS reasons
  FROM s LEFT JOIN d ON d.extract_id = s.extract_id AND d.k = s.k)
SELECT * FROM r WHERE len(reasons) > 0"""
KEY_COLLISION_REPORT = f"""
SELECT {norm('customer_id')} AS key_norm, list_sort(list(DISTINCT customer_id)) AS spellings,
       list_sort(list(DISTINCT extract_id)) AS extracts
FROM crm_snapshots WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) > 1"""
CHECK_DATA_QUALITY = f"""
WITH s AS (SELECT * FROM crm_snapshots),
c AS (
  SELECT extract_id,
    count(*) FILTER (WHERE {norm('account_status')} NOT IN ('active', 'inactive', 'closed', 'suspended')) AS status_domain,
    count(*) FILTER (WHERE {norm('preferred_contact_method')} NOT IN ('email', 'phone', 'mail', 'sms')) AS contact_domain,
    count(*) FILTER (WHERE annual_income < 0) AS negative_income,
    count(*) FILTER (WHERE total_purchase_amount < 0) AS negative_purchases,
    count(*) FILTER (WHERE date_of_birth > CAST(extracted_at AS DATE)) AS future_birth_date,
    count(*) FILTER (WHERE NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')) AS email_pattern
  FROM s GROUP BY extract_id)
UNPIVOT c ON status_domain, contact_domain, negative_income, negative_purchases, future_birth_date, email_pattern
INTO NAME rule VALUE violations"""

EXTRACT_TO_STAGING = HIST + """
SELECT extract_id, (null_keys = 0 AND too_long_rows = 0 AND dup_rows = 0) AS accepted,
  CASE WHEN null_keys = 0 AND too_long_rows = 0 AND dup_rows = 0 THEN n_rows END AS rows_staged,
  list_sort(list_filter([CASE WHEN dup_rows > 0 THEN 'duplicate_key' END, CASE WHEN null_keys > 0 THEN 'null_key' END,
                         CASE WHEN too_long_rows > 0 THEN 'too_long' END], lambda x: x IS NOT NULL)) AS violations
FROM ext"""
STAGE_SNAPSHOT = HIST + "SELECT extract_id, " + ", ".join(SOURCE20) + " FROM staged"
ROWS_LOADED = HIST + "SELECT extract_id, count(*) AS rows_loaded FROM staged GROUP BY extract_id"
REFRESH_DIMENSION = HIST + f"SELECT {DIM_LIST} FROM final"
SCD1_MERGE_EXACT = HIST_EXACT + f"SELECT {DIM_LIST} FROM final"
SCD1_MERGE = HIST + f"SELECT load_extract_id AS extract_id, {DIM_LIST} FROM dim_after"
CLASSIFY_CHANGES = HIST + """
SELECT load_extract_id AS extract_id,
       CASE WHEN load_action = 'INSERT' THEN source_customer_id ELSE customer_id END AS customer_id,
       load_action AS action
FROM dim_after"""
ROW_CHANGED = HIST + "SELECT extract_id, source_customer_id AS customer_id, changed, changed_exact FROM facts WHERE changed IS NOT NULL"
UPDATE_MATCHED = HIST + f"SELECT extract_id, {DIM_LIST} FROM facts WHERE action = 'UPDATE'"
INSERT_NEW = HIST + f"SELECT extract_id, {DIM_LIST} FROM facts WHERE action = 'INSERT'"
ASSIGN_SURROGATE_KEYS = HIST + "SELECT customer_key, extract_id, customer_id FROM facts WHERE action = 'INSERT'"
MERGE_ACTIONS = HIST + "SELECT extract_id, customer_key, customer_id, action FROM facts WHERE action IN ('INSERT', 'UPDATE')"
MERGE_COUNTS = HIST + """
SELECT l.extract_id, count(*) FILTER (WHERE f.action = 'INSERT') AS inserts, count(*) FILTER (WHERE f.action = 'UPDATE') AS updates,
  count(*) FILTER (WHERE f.action IN ('INSERT', 'UPDATE')) AS total,
  'Inserts: ' || count(*) FILTER (WHERE f.action = 'INSERT') || ', Updates: ' || count(*) FILTER (WHERE f.action = 'UPDATE') AS label
FROM loads l LEFT JOIN facts f ON f.extract_id = l.extract_id GROUP BY l.extract_id"""
LOAD_DIMENSION = HIST + """
SELECT l.extract_id, count(*) FILTER (WHERE f.action = 'INSERT') AS inserts, count(*) FILTER (WHERE f.action = 'UPDATE') AS updates,
  count(*) FILTER (WHERE f.action IN ('INSERT', 'UPDATE')) AS rows_affected,
  'Inserts: ' || count(*) FILTER (WHERE f.action = 'INSERT') || ', Updates: ' || count(*) FILTER (WHERE f.action = 'UPDATE') AS step_name,
  'Success' AS status
FROM loads l LEFT JOIN facts f ON f.extract_id = l.extract_id GROUP BY l.extract_id"""
LOAD_HISTORY_COUNTS = HIST + """
SELECT e.extract_id, (e.null_keys = 0 AND e.too_long_rows = 0 AND e.dup_rows = 0) AS accepted,
  a.inserts, a.updates, a.unchanged, a.retained
FROM ext e LEFT JOIN (
  SELECT load_extract_id AS extract_id,
    count(*) FILTER (WHERE load_action = 'INSERT') AS inserts, count(*) FILTER (WHERE load_action = 'UPDATE') AS updates,
    count(*) FILTER (WHERE load_action = 'UNCHANGED') AS unchanged, count(*) FILTER (WHERE load_action = 'RETAINED') AS retained
  FROM dim_after GROUP BY 1) a USING (extract_id)"""
STAMP_LOAD_DATE = HIST + "SELECT load_extract_id AS extract_id, customer_key, load_date FROM dim_after"
SEGMENT_BAND_SUMMARY = HIST + """
SELECT customer_segment, income_category, count(*) AS customers, count(*) FILTER (WHERE is_active) AS active_customers
FROM final GROUP BY 1, 2"""
SLICE_DIMENSION = HIST + """
SELECT customer_key, customer_id, full_name, email, income_category FROM final
WHERE customer_segment = 'Gold' AND is_active"""
CHECK_DUPLICATES = HIST + f"""
SELECT (SELECT count(*) FROM (SELECT {norm('customer_id')} FROM final GROUP BY 1 HAVING count(*) > 1)) AS duplicate_business_keys,
       (SELECT count(*) FROM (SELECT customer_key FROM final GROUP BY 1 HAVING count(*) > 1)) AS duplicate_surrogate_keys,
       (SELECT count(*) FROM (SELECT {norm('customer_id')} FROM final GROUP BY 1 HAVING count(*) > 1)) = 0
       AND (SELECT count(*) FROM (SELECT customer_key FROM final GROUP BY 1 HAVING count(*) > 1)) = 0 AS passed"""
CHECK_NULLS = HIST + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM final" for c in DIM
)
_LAST = "(SELECT CAST(max(as_of) AS DATE) FROM loads)"
_REDERIVED = derived("d", _LAST)
CHECK_TRANSFORMATIONS = HIST + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE d.{c} IS DISTINCT FROM {_REDERIVED[c]}) AS mismatches FROM final d"
    for c in ["full_name", "age", "income_category", "customer_segment", "is_active"]
)
_NEWEST = "(SELECT * FROM staged WHERE ord = (SELECT max(ord) FROM loads))"
DIMENSION_DRIFT_REPORT = HIST + f"""
SELECT customer_key, customer_id, drifted FROM (
  SELECT d.customer_key, d.customer_id, list_sort(list_filter([
    {', '.join(f"CASE WHEN d.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in COPIED17)},
    CASE WHEN d.age IS DISTINCT FROM ({_REDERIVED['age']}) THEN 'age' END], lambda x: x IS NOT NULL)) AS drifted
  FROM final d JOIN {_NEWEST} s ON s.k = d.k)
WHERE len(drifted) > 0"""
_SRC_DERIVED = derived("s", _LAST)
MAPPING_REPORT = HIST + " UNION ALL ".join(
    (f"SELECT '{c}' AS target_column, '' AS source_columns, 'System Generated' AS mapping_type, CAST(NULL AS BIGINT) AS mismatches"
     if c in ("customer_key", "load_date") else
     f"SELECT '{c}', '{ {'full_name': 'first_name, last_name', 'age': 'date_of_birth', 'income_category': 'annual_income', 'customer_segment': 'total_purchase_amount', 'is_active': 'account_status'}[c]}', 'Transformation', "
     f"(SELECT count(*) FILTER (WHERE d.{c} IS DISTINCT FROM {_SRC_DERIVED[c]}) FROM final d JOIN {_NEWEST} s ON s.k = d.k)"
     if c in _SRC_DERIVED else
     f"SELECT '{c}', '{c}', '1:1 Direct', (SELECT count(*) FILTER (WHERE d.{c} IS DISTINCT FROM s.{c}) FROM final d JOIN {_NEWEST} s ON s.k = d.k)")
    for c in DIM
)
PROFILE_DATASETS = HIST + """
SELECT 'crm_snapshots' AS name, 'source' AS role, (SELECT count(*) FROM crm_snapshots) AS row_count
UNION ALL SELECT 'staging', 'staging', (SELECT count(*) FROM staged WHERE ord = (SELECT max(ord) FROM loads))
UNION ALL SELECT 'dimension', 'target', (SELECT count(*) FROM final)
UNION ALL SELECT 'run_log', 'log', (SELECT count(DISTINCT log_id) FROM etl_log_events)"""
CHECK_ROW_COUNTS = HIST + """
SELECT l.extract_id, e.n_rows AS source_rows, (SELECT count(*) FROM staged s WHERE s.extract_id = l.extract_id) AS staged_rows,
  (SELECT count(DISTINCT s.k) FROM staged s WHERE s.extract_id = l.extract_id
     AND NOT EXISTS (SELECT 1 FROM dim_after a WHERE a.load_extract_id = l.extract_id AND a.k = s.k)) AS missing_keys,
  e.n_rows = (SELECT count(*) FROM staged s WHERE s.extract_id = l.extract_id) AS passed
FROM loads l JOIN ext e USING (extract_id)"""

RUN_LOG = """
WITH e AS (SELECT DISTINCT * FROM etl_log_events),
c AS (SELECT log_id, arg_max(struct_pack(step_name, status, rows_affected, error_message, event_time), (event_time, event_id)) AS c
      FROM e WHERE status IN ('Success', 'Failed') GROUP BY log_id),
o AS (SELECT log_id, arg_min(struct_pack(s := step_name), (event_time, event_id)).s AS step_name, min(event_time) AS start_time
      FROM e WHERE status = 'Started' GROUP BY log_id),
ids AS (SELECT log_id, min(run_id) AS run_id, min(procedure_name) AS procedure_name FROM e GROUP BY log_id)
SELECT ids.log_id, ids.run_id, ids.procedure_name,
  CASE WHEN c.c IS NOT NULL THEN c.c.step_name ELSE o.step_name END AS step_name,
  CASE WHEN c.c IS NOT NULL THEN c.c.status ELSE 'Started' END AS status,
  c.c.rows_affected AS rows_affected, c.c.error_message AS error_message,
  o.start_time, c.c.event_time AS end_time
FROM ids LEFT JOIN c USING (log_id) LEFT JOIN o USING (log_id)"""
_RUN_LOG_CTE = "WITH rl AS (" + RUN_LOG + ")\n"
_SECS = "(floor(epoch_us(end_time) / 1000000) - floor(epoch_us(start_time) / 1000000))"
RUN_DURATIONS = _RUN_LOG_CTE + f"""
SELECT log_id, procedure_name, step_name, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_text,
  CAST({_SECS} AS BIGINT) AS elapsed_seconds FROM rl"""
CHECK_ETL_AUDIT = _RUN_LOG_CTE + """
SELECT procedure_name, count(*) AS steps, count(*) FILTER (WHERE status = 'Failed') AS failed_steps,
  count(*) FILTER (WHERE status = 'Started') AS open_steps,
  arg_max(status, (start_time, log_id)) AS last_status, arg_max(start_time, (start_time, log_id)) AS last_start_time
FROM rl GROUP BY procedure_name"""
RUN_OUTCOMES = _RUN_LOG_CTE + f"""
SELECT run_id,
  arg_min(status, log_id) FILTER (WHERE procedure_name = 'usp_MasterETL_DimCustomer' AND step_name = 'Pipeline Start') AS outcome,
  count(*) AS steps, count(*) FILTER (WHERE status = 'Failed') AS failed_steps,
  arg_min(struct_pack(e := error_message), (end_time IS NULL, end_time, log_id)) FILTER (WHERE status = 'Failed').e AS first_error,
  arg_min(struct_pack(t := start_time), log_id) FILTER (WHERE procedure_name = 'usp_MasterETL_DimCustomer' AND step_name = 'Pipeline Start') .t AS run_start,
  arg_min(struct_pack(x := CAST({_SECS} AS BIGINT)), log_id) FILTER (WHERE procedure_name = 'usp_MasterETL_DimCustomer' AND step_name = 'Pipeline Start').x AS run_seconds
FROM rl GROUP BY run_id"""

LATEST_CUSTOMER_VERSIONS = f"""
SELECT {norm('customer_id')} AS key_norm,
  arg_max(change_id, (last_modified_date IS NOT NULL, last_modified_date, change_id)) AS change_id,
  max(last_modified_date) AS last_modified_date, count(DISTINCT change_id) AS images
FROM crm_changes WHERE customer_id IS NOT NULL GROUP BY 1"""
LATE_CHANGE_REPORT = """
WITH f AS (SELECT change_id, min(received_at) AS received_at, max(last_modified_date) AS lmd FROM crm_changes GROUP BY change_id)
SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS images,
  count(*) FILTER (WHERE received_at > lmd + INTERVAL 1 HOUR) AS late_images,
  CAST(max(floor((epoch_us(received_at) - epoch_us(lmd)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM f GROUP BY 1"""
DUPLICATE_DELIVERY_REPORT = """
SELECT change_id, max(customer_id) AS customer_id, count(*) AS deliveries FROM crm_changes GROUP BY change_id HAVING count(*) > 1"""
TOP_CHANGED_CUSTOMERS = f"""
SELECT CAST(row_number() OVER (ORDER BY images DESC, key_norm) AS INTEGER) AS rank, key_norm, images FROM (
  SELECT {norm('customer_id')} AS key_norm, count(DISTINCT change_id) AS images FROM crm_changes
  WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY images DESC, key_norm LIMIT 10)"""

SCAN_TEXT_FILES = """
SELECT file_id, path, CASE WHEN ok THEN text END AS text, CASE WHEN NOT ok THEN 'invalid_utf8' END AS error FROM (
  SELECT file_id, path, TRY(decode(content)) AS text, TRY(decode(content)) IS NOT NULL AS ok
  FROM script_files WHERE lower(path) LIKE '%.sql' AND length <= 16777216)"""
RENDER_MARKDOWN_TABLES = """
WITH r AS (SELECT DISTINCT ON (sample_id, sheet, row_no) * FROM layout_samples),
l AS (
  SELECT sample_id, sheet, row_no, CASE WHEN row_no = 1 THEN
      '| ' || array_to_string(list_transform(cells, lambda c: coalesce(c, '')), ' | ') || ' |' || chr(10) ||
      '| ' || array_to_string(list_transform(cells, lambda c: '---'), ' | ') || ' |'
    ELSE '| ' || array_to_string(list_transform(cells, lambda c: substring(replace(replace(coalesce(c, ''), chr(10), ' '), '|', '/'), 1, 200)), ' | ') || ' |'
    END AS line
  FROM r),
s AS (SELECT sample_id, sheet, '### Sheet: ' || sheet || chr(10) || string_agg(line, chr(10) ORDER BY row_no) AS t FROM l GROUP BY 1, 2)
SELECT sample_id, string_agg(t, chr(10) || chr(10) ORDER BY sheet) AS markdown FROM s GROUP BY sample_id"""


DIM_TYPES = {
    "customer_key": "bigint", "age": "int", "date_of_birth": "date", "account_open_date": "date",
    "annual_income": "decimal(18,2)", "total_purchase_amount": "decimal(18,2)", "is_active": "boolean",
    "load_date": "timestamp_ntz",
}
SOURCE_TYPES = {**DIM_TYPES, "last_modified_date": "timestamp_ntz"}


def _profile(dataset: str, table: str, cols: list[str], types: dict[str, str], roles: dict[str, str]) -> str:
    parts = []
    for i, c in enumerate(cols):
        t = types.get(c, "string")
        text = f"strftime(min({c}), '%Y-%m-%d %H:%M:%S.%f')" if t == "timestamp_ntz" else f"CAST(min({c}) AS VARCHAR)"
        if t == "timestamp_ntz":
            text = f"regexp_replace(regexp_replace({text}, '0+$', ''), '\\.$', '')"
        elif t == "boolean":
            text = f"lower(CAST(min(CAST({c} AS INTEGER)) = 1 AS VARCHAR))"
        parts.append(
            f"SELECT '{dataset}' AS dataset, {i + 1} AS column_number, '{c}' AS column_name, '{t}' AS data_type, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
            f"(count({c}) = count(*) AND count(DISTINCT {c}) = count(*)) AS is_unique, '{roles.get(c, 'Source')}' AS role, "
            f"{text} AS sample_value FROM {table}"
        )
    return " UNION ALL ".join(parts)


_TARGET_ROLES = {c: "1:1 Mapping" for c in DIM}
_TARGET_ROLES.update({"customer_key": "Surrogate Key", "customer_id": "Business Key", "load_date": "System"})
_TARGET_ROLES.update({c: "Transformed" for c in ["full_name", "age", "income_category", "customer_segment", "is_active"]})
PROFILE_COLUMNS = HIST + ", newest AS " + _NEWEST + "\n" + _profile(
    "source", "newest", SOURCE20, SOURCE_TYPES, {"customer_id": "Business Key"}
) + " UNION ALL " + _profile("target", "final", DIM, DIM_TYPES, _TARGET_ROLES)


def _dictionary_text(c: str) -> str:
    t = DIM_TYPES.get(c, "string")
    if t == "timestamp_ntz":
        return f"regexp_replace(regexp_replace(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\\.$', '')"
    if t == "boolean":
        return f"lower(CAST({c} AS VARCHAR))"
    return f"CAST({c} AS VARCHAR)"


DATA_DICTIONARY = HIST + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    + (f"CAST(max(length({c})) AS INTEGER)" if DIM_TYPES.get(c, "string") == "string" else "CAST(NULL AS INTEGER)")
    + f" AS max_length, count(DISTINCT {c}) AS distinct_count, "
    f"CASE WHEN count(DISTINCT {c}) <= 10 THEN coalesce(list_sort(list(DISTINCT {_dictionary_text(c)}) "
    f"FILTER (WHERE {c} IS NOT NULL)), []) END "
    "AS domain FROM final"
    for c in DIM
)
_EX = derived("s", _LAST)
TRANSFORMATION_EXAMPLES = HIST + f"""
, newest AS {_NEWEST},
ex AS (
  SELECT 'income_category' AS rule, {_EX['income_category']} AS outcome, k, customer_id, {_EX['income_category']} AS out FROM newest s
  UNION ALL SELECT 'customer_segment', {_EX['customer_segment']}, k, customer_id, {_EX['customer_segment']} FROM newest s
  UNION ALL SELECT 'is_active', lower(CAST({_EX['is_active']} AS VARCHAR)), k, customer_id, lower(CAST({_EX['is_active']} AS VARCHAR)) FROM newest s
  UNION ALL SELECT 'full_name', CASE WHEN {_EX['full_name']} = '' THEN 'empty' ELSE 'value' END, k, customer_id, {_EX['full_name']} FROM newest s
  UNION ALL SELECT 'age', CASE WHEN ({_EX['age']}) IS NULL THEN 'NULL' ELSE 'value' END, k, customer_id, CAST({_EX['age']} AS VARCHAR) FROM newest s)
SELECT rule, outcome, arg_min(customer_id, k) AS customer_id, coalesce(arg_min(struct_pack(o := out), k).o, '') AS example_output
FROM ex GROUP BY rule, outcome"""


def expected_statements() -> dict[str, str]:
    """Job name to DuckDB statement."""
    names = [
        "full_name", "age_years", "income_category", "customer_segment", "is_active",
        "derive_dimension_columns", "map_columns", "scan_table", "apply_defaults", "enforce_not_null",
        "conform_schema", "enforce_unique", "quarantine_invalid_rows", "key_collision_report",
        "check_data_quality", "extract_to_staging", "stage_snapshot", "rows_loaded", "refresh_dimension",
        "scd1_merge_exact", "scd1_merge", "classify_changes", "row_changed", "update_matched", "insert_new",
        "assign_surrogate_keys", "merge_actions", "merge_counts", "load_dimension", "load_history_counts",
        "stamp_load_date", "segment_band_summary", "slice_dimension", "check_duplicates", "check_nulls",
        "check_transformations", "dimension_drift_report", "mapping_report", "profile_datasets",
        "check_row_counts", "run_log", "run_durations", "check_etl_audit", "run_outcomes",
        "latest_customer_versions", "late_change_report", "duplicate_delivery_report",
        "top_changed_customers", "scan_text_files", "render_markdown_tables", "profile_columns",
        "data_dictionary", "transformation_examples",
    ]
    g = globals()
    out = {n: g[n.upper()] for n in names}
    for alias, src in [("write_dimension", "refresh_dimension"), ("refresh_from_staging", "refresh_dimension"),
                       ("resume_refresh_after_stop", "refresh_dimension"), ("scan_jdbc", "scan_table"),
                       ("streaming_run_log", "run_log"), ("streaming_script_intake", "scan_text_files")]:
        out[alias] = out[src]
    return out
