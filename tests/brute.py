"""Plain-Python implementations used as test oracles.

They fold loads one at a time, row by row, exactly as the rules read, so
they share no code with the Spark implementations they check.
"""

from __future__ import annotations

import calendar
import json
import datetime as dt

LIMITS = {
    "customer_id": 20, "postal_code": 20, "first_name": 100, "last_name": 100, "city": 100,
    "state_province": 100, "country": 100, "email": 256, "address_line1": 256,
    "address_line2": 256, "phone": 50, "preferred_contact_method": 50, "gender": 10,
    "marital_status": 20, "account_status": 20,
}
COPIED = [
    "customer_id", "first_name", "last_name", "email", "phone", "date_of_birth", "gender",
    "marital_status", "address_line1", "address_line2", "city", "state_province", "postal_code",
    "country", "annual_income", "total_purchase_amount", "account_open_date", "account_status",
]
TRACKED = [
    "first_name", "last_name", "email", "phone", "gender", "marital_status", "address_line1",
    "city", "state_province", "country", "annual_income", "total_purchase_amount", "account_status",
]
MONEY = {"annual_income", "total_purchase_amount"}


def norm(k):
    return None if k is None else k.rstrip(" ").lower()


def u16(s):
    return len(s.encode("utf-16-le")) // 2


def full_name(first, last):
    return " ".join(p for p in (first, last) if p is not None).strip(" ")


def age(dob, as_of):
    if dob is None or dob > as_of:
        return None
    n = as_of.year - dob.year
    y = dob.year + n
    day = min(dob.day, calendar.monthrange(y, dob.month)[1])
    return n - (1 if dt.date(y, dob.month, day) > as_of else 0)


def band(v, edges, labels):
    if v is None:
        return "Unknown"
    for e, lab in zip(edges, labels):
        if v < e:
            return lab
    return labels[-1]


def is_active(s):
    return s is not None and s.rstrip(" ").upper() == "ACTIVE"


def derived(r, as_of_date):
    return {
        "full_name": full_name(r["first_name"], r["last_name"]),
        "age": age(r["date_of_birth"], as_of_date),
        "income_category": band(r["annual_income"], (30000, 75000, 150000), ("Low", "Medium", "High", "Very High")),
        "customer_segment": band(r["total_purchase_amount"], (1000, 10000, 50000), ("Bronze", "Silver", "Gold", "Platinum")),
        "is_active": is_active(r["account_status"]),
    }


def accepted(rows):
    keys = [norm(r["customer_id"]) for r in rows]
    if any(k is None for k in keys) or len(set(keys)) != len(keys):
        return False
    for r in rows:
        for c, n in LIMITS.items():
            if r[c] is not None and u16(r[c]) > n:
                return False
    return True


def changed(old, new, mode):
    if mode == "tracked":
        for c in TRACKED:
            a, b = old[c], new[c]
            if c in MONEY:
                if (a or 0) != (b or 0):
                    return True
            elif (norm(a) or "") != (norm(b) or ""):
                return True
        return False
    return any(old[c] != new[c] for c in COPIED if c != "customer_id")


def fold(batches, mode="tracked"):
    """batches: list of (batch_id, as_of datetime, rows) in load order.

    Returns (dimension dict key_norm -> row, per-load list of (batch_id, {key_norm: action})).
    """
    dim, log = {}, []
    for bid, as_of, rows in batches:
        max_key = max((r["customer_key"] for r in dim.values()), default=0)
        actions = {k: "RETAINED" for k in dim}
        new = []
        for r in rows:
            k = norm(r["customer_id"])
            if k in dim:
                if changed(dim[k], r, mode):
                    row = dict(dim[k])
                    row.update({c: r[c] for c in COPIED if c != "customer_id"})
                    row.update(derived(row, as_of.date()))
                    row["load_date"] = as_of
                    dim[k] = row
                    actions[k] = "UPDATE"
                else:
                    actions[k] = "UNCHANGED"
            else:
                new.append((k, r))
        for i, (k, r) in enumerate(sorted(new, key=lambda kr: kr[0])):
            row = {c: r[c] for c in COPIED}
            row.update(derived(row, as_of.date()))
            row["customer_key"] = max_key + i + 1
            row["load_date"] = as_of
            dim[k] = row
            actions[k] = "INSERT"
        log.append((bid, actions))
    return dim, log


def snapshot_batches(pdf):
    """Accepted extracts of a crm_snapshots pandas frame, as fold input."""
    out = []
    for eid in sorted(pdf["extract_id"].unique()):
        part = pdf[pdf["extract_id"] == eid]
        rows = [clean(r) for r in part.to_dict("records")]
        if accepted(rows):
            out.append((int(eid), part["extracted_at"].iloc[0].to_pydatetime(), rows))
    return out


def clean(r):
    import pandas as pd

    out = {}
    for k, v in r.items():
        if v is None or (not isinstance(v, str) and pd.isna(v)):
            out[k] = None
        else:
            out[k] = v
    return out


def change_batches(pdf):
    """Daily batches of a crm_changes pandas frame, folded as the incremental upsert states.

    Rows with a NULL key or an over-long value are left out; per batch and key
    the newest image (last_modified_date, then change_id) is kept unless an
    earlier batch kept an image at least as new.
    """
    rows = [clean(r) for r in pdf.to_dict("records")]
    valid = []
    for r in rows:
        if r["customer_id"] is None:
            continue
        if any(r[c] is not None and u16(r[c]) > n for c, n in LIMITS.items()):
            continue
        valid.append(r)
    by_day = {}
    for r in valid:
        by_day.setdefault(r["received_at"].date(), []).append(r)
    newest = {}
    out = []
    for day in sorted(by_day):
        best = {}
        for r in by_day[day]:
            k = norm(r["customer_id"])
            rank = (r["last_modified_date"] is not None, r["last_modified_date"], r["change_id"], r["received_at"])
            if k not in best or rank > best[k][0]:
                best[k] = (rank, r)
        kept = []
        for k, (rank, r) in best.items():
            # NULL is earlier than any time and equal to NULL.
            prev, date = newest.get(k), r["last_modified_date"]
            if k not in newest or (date is not None and (prev is None or date > prev)):
                kept.append(r)
                newest[k] = date
        as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        out.append((day, as_of, kept))
    return out


def snake(header):
    out = header.lower().replace(" ", "_").replace("/", "_")
    for ch in "().":
        out = out.replace(ch, "")
    return out


def resolve(record, header):
    """The value a sheet header takes from a record (a list of key, value pairs in order), or None."""
    if not isinstance(record, list):
        return None
    keys = [k for k, _ in record]
    s, low = snake(header), header.lower()
    tiers = [
        lambda k: k == header,
        lambda k: k == s,
        lambda k: k.lower() == low or k.lower().replace(" ", "_") == s,
        lambda k: k.lower().replace("_", " ") in low or low in k.lower().replace("_", " "),
    ]
    for t in tiers:
        for i, k in enumerate(keys):
            if t(k):
                return record[i][1]
    return None


ENVELOPE = ("response", "result", "text", "content", "output", "answer", "message", "data")


class _Bad(ValueError):
    pass


def _strict(text):
    """json.loads that rejects duplicate keys, NaN and infinities; pairs keep key order."""

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise _Bad("duplicate key")
        return items

    def constant(_):
        raise _Bad("not JSON")

    return json.loads(text, object_pairs_hook=pairs, parse_constant=constant)


def unwrap(text):
    """(payload value, error) of one reply, by the envelope rules."""
    try:
        v = _strict(text)
    except (ValueError, RecursionError):
        return None, "not_json"
    if isinstance(v, str):
        try:
            return _strict(v), None
        except (ValueError, RecursionError):
            return None, "payload_not_json"
    if not (isinstance(v, list) and all(isinstance(p, tuple) and len(p) == 2 for p in v)) or (
        isinstance(v, list) and v and not isinstance(v[0], tuple)
    ):
        return None, "not_object"
    d = dict(v)
    for k in ENVELOPE:
        if k in d and isinstance(d[k], str):
            try:
                return _strict(d[k]), None
            except (ValueError, RecursionError):
                return None, "payload_not_json"
        if k in d and _is_object(d[k]):
            return d[k], None
    return v, None


def _is_object(x):
    return isinstance(x, list) and all(isinstance(p, tuple) and len(p) == 2 for p in x) and (
        len(x) == 0 or isinstance(x[0], tuple)
    )
