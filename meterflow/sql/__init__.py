"""DuckDB statements that state, independently of Spark, what each job returns.

They run over the same Parquet tables registered as views under their table
names and serve as tests of the Spark jobs.  Each ``<name>.sql`` file holds one
statement; statements that start from the typed fact read a ``fact`` relation,
which :func:`statement` supplies from ``usage_fact.sql``.  Repeated conversion
snippets are written once here and filled into the files' ``{...}`` slots.
"""

from __future__ import annotations

import re
from pathlib import Path

from meterflow.schema import CONVERTED_COLUMNS, RAW_FIELDS, SERVED_COLUMNS, STORED_COLUMNS

_HERE = Path(__file__).parent
_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _int_text(col: str, typ: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}, ' '), '{_INT}') "
            f"THEN TRY_CAST(trim({col}, ' ') AS {typ}) END")


def _dec_text(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}, ' '), '{_DEC}') "
            f"THEN TRY_CAST(trim({col}, ' ') AS DOUBLE) END")


def _time_parts(text: str, p: str) -> str:
    return ", ".join([f"regexp_extract({text}, '{_TIME}', {i}) AS {p}_{s}" for i, s in
                      ((1, "d"), (2, "c"), (3, "f"), (4, "z"))] + [f"regexp_matches({text}, '{_TIME}') AS {p}_ok"])


def _instant(p: str) -> str:
    h, m, s = (f"TRY_CAST(substr({p}_c, {i}, 2) AS INTEGER)" for i in (1, 4, 7))
    zh, zm = f"TRY_CAST(substr({p}_z, 2, 2) AS INTEGER)", f"TRY_CAST(substr({p}_z, 5, 2) AS INTEGER)"
    return (f"CASE WHEN {p}_ok AND TRY_CAST({p}_d AS DATE) IS NOT NULL "
            f"AND ({p}_c = '' OR ({h} <= 23 AND {m} <= 59 AND {s} <= 59)) "
            f"THEN CAST(TRY_CAST({p}_d AS DATE) AS TIMESTAMP) "
            f"+ to_seconds(CASE WHEN {p}_c = '' THEN 0 ELSE {h} * 3600 + {m} * 60 + {s} END) "
            f"+ to_microseconds(CASE WHEN {p}_f = '' THEN 0 ELSE CAST(rpad(substr({p}_f, 1, 6), 6, '0') AS BIGINT) END) "
            f"- to_minutes(CASE WHEN {p}_z IN ('', 'Z') THEN 0 ELSE "
            f"(CASE WHEN substr({p}_z, 1, 1) = '-' THEN -1 ELSE 1 END) * ({zh} * 60 + {zm}) END) END")


def _json_ok(text: str) -> str:
    """SQL that is true when an object line's known fields hold their raw types."""
    allowed = {"string": "('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL')",
               "bigint": "('BIGINT','UBIGINT','NULL')", "double": "('BIGINT','UBIGINT','DOUBLE','NULL')",
               "boolean": "('BOOLEAN','NULL')"}
    checks = []
    for name, t in RAW_FIELDS:
        kind = t.simpleString()
        c = f"coalesce(json_type({text}, '$.{name}') IN {allowed[kind]}, true)"
        if kind == "bigint":
            c += (f" AND (json_type({text}, '$.{name}') IS DISTINCT FROM 'UBIGINT' "
                  f"OR TRY_CAST(json_extract({text}, '$.{name}') AS BIGINT) IS NOT NULL)")
        checks.append(f"({c})")
    return " AND ".join(checks)


def _json_fields(text: str) -> str:
    out = []
    for name, t in RAW_FIELDS:
        kind = t.simpleString()
        if kind == "string":
            out.append(f"json_extract_string({text}, '$.{name}') AS {name}")
        else:
            out.append(f"CAST(json_extract({text}, '$.{name}') AS {kind.upper()}) AS {name}")
    return ",\n  ".join(out)


def _fill(text: str, **extra: str) -> str:
    def one(m: re.Match) -> str:
        parts = m.group(1).split(":")
        key = parts[0]
        if key == "int_text":
            return _int_text(parts[1], parts[2])
        if key == "dec_text":
            return _dec_text(parts[1])
        if key == "time_parts":
            return _time_parts(parts[1], parts[2])
        if key == "instant":
            return _instant(parts[1])
        if key == "json_ok":
            return _json_ok(parts[1])
        if key == "json_fields":
            return _json_fields(parts[1])
        if key == "served":
            return ", ".join(SERVED_COLUMNS)
        if key == "stored":
            return ", ".join(STORED_COLUMNS)
        if key == "counted":
            return ", ".join(f"count({c}) AS {c}" for c in CONVERTED_COLUMNS)
        return extra[key]
    return re.sub(r"\{([a-z_]+(?::[A-Za-z0-9_]+)*)\}", one, text)


def fact_statement(true_max_time: bool = False, extra_columns: str = "", source: str = "usage_records") -> str:
    max_time = "ts_maxu" if true_max_time else "CAST(CAST(ts_ud AS DATE) AS TIMESTAMP)"
    return _fill((_HERE / "usage_fact.sql").read_text(), max_usage_time=max_time,
                 extra_columns=extra_columns, source=source)


# Statements whose fact differs from the default one.
_FACT_OPTIONS = {
    "normalize_usage_true_max_time": {"true_max_time": True},
    "append_run": {"extra_columns": ", run_id"},
    "charges_by_run": {"extra_columns": ", run_id"},
    "late_usage_rows": {"extra_columns": ", run_id"},
    "changed_subscriptions": {"extra_columns": ", run_id"},
    "rebuild_cover": {"extra_columns": ", run_id"},
    "conversion_losses": {"extra_columns": ", run_id"},
    "erase_subscription": {"extra_columns": ", run_id"},
    "renew_extracts": {"extra_columns": ", run_id"},
    "serve_while_refreshing": {"extra_columns": ", run_id"},
    "refresh_snapshot": {"extra_columns": ", run_id"},
    "refresh_runs_in_order": {"extra_columns": ", run_id"},
    "ingest_text_run": {"extra_columns": ", file_path, line_no", "source": "accepted"},
}
# Statements that read the accepted text lines as the fact's source.
_ACCEPTED_SOURCE = {"ingest_text_run"}


def _relation(name: str) -> str:
    return _fill((_HERE / f"{name}.sql").read_text())


# Shared relations a statement may read, in dependency order, and their files.
_RELATIONS = [("accepted", "scan_usage_json"), ("rejected", "quarantine_bad_lines"), ("fact", None), ("messages", "decode_requests"),
              ("row_counts", "request_row_counts"), ("interval_rows", "route_requests_in_interval"),
              ("statuses", "request_status")]


def statement(name: str) -> str:
    """The full DuckDB statement for one job, with the shared relations it reads."""
    body = _relation(name)
    needed: dict[str, str] = {}
    pending = [body]
    while pending:
        text = pending.pop()
        for rel, file in _RELATIONS:
            if rel in needed or file == name or not re.search(rf"\b{rel}\b", text):
                continue
            if rel == "fact":
                needed[rel] = fact_statement(**_FACT_OPTIONS.get(name, {}))
                if name in _ACCEPTED_SOURCE:
                    pending.append("accepted")
            else:
                needed[rel] = _relation(file)
            pending.append(needed[rel])
    ctes = [f"{rel} AS (\n{needed[rel]}\n)" for rel, _ in _RELATIONS if rel in needed]
    if not ctes:
        return body
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if code[:4].upper() == "WITH":
        return f"WITH {', '.join(ctes)},\n{code[4:].lstrip()}"
    return f"WITH {', '.join(ctes)}\n{code}"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "usage_fact")
