"""Reference SQL for the views and reports, for checking results in another
SQL engine (DuckDB) over the raw tables registered under their names.

The stored tables of a load are stated once, as common table expressions
``s_<table>`` generated from the table specs; each report's own SQL lives in
``sql/<report>.sql`` beside this module and reads those expressions.
"""

from __future__ import annotations

import re
from importlib import resources

from mercato.tables import MARKETPLACE, TableSpec, load_order

_WS = "' ' || chr(9) || chr(10) || chr(13)"

# Raw location points reduced to one row per zip prefix: mean coordinates,
# most frequent folded city and most frequent raw state, ties to the value
# seen first.
CLEAN_GEOLOCATION_SQL = f"""
geo_points AS (
  SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng,
         lower(trim(strip_accents(geolocation_city), {_WS})) AS city,
         geolocation_state AS state, seq
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
geo_city AS (
  SELECT zip, city FROM (
    SELECT zip, city, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, min(seq)) AS rn
    FROM geo_points WHERE city IS NOT NULL GROUP BY zip, city) WHERE rn = 1),
geo_state AS (
  SELECT zip, state FROM (
    SELECT zip, state, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, min(seq)) AS rn
    FROM geo_points WHERE state IS NOT NULL GROUP BY zip, state) WHERE rn = 1),
clean_geolocation AS (
  SELECT m.zip AS geolocation_zip_code_prefix, m.lat AS geolocation_lat, m.lng AS geolocation_lng,
         c.city AS geolocation_city, s.state AS geolocation_state
  FROM (SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM geo_points GROUP BY zip) m
  LEFT JOIN geo_city c USING (zip) LEFT JOIN geo_state s USING (zip))"""


def _stored_cte(spec: TableSpec) -> str:
    cols = ", ".join(spec.column_names)
    source = "clean_geolocation" if spec.clean_locations else (spec.input or spec.name)
    pk = spec.primary_key
    parts = [f"d_{spec.name} AS (SELECT DISTINCT {cols} FROM {source})"]
    where = [f"{k} IS NOT NULL" for k in pk]
    key_ok = (f"k_{spec.name} AS (SELECT * FROM d_{spec.name} WHERE {' AND '.join(where)} "
              f"QUALIFY count(*) OVER (PARTITION BY {', '.join(pk)}) = 1)") if pk else \
        f"k_{spec.name} AS (SELECT * FROM d_{spec.name})"
    parts.append(key_ok)
    select = []
    conds = []
    for c in spec.column_names:
        fk = next((f for f in spec.foreign_keys if f.columns == (c,)), None)
        if fk and spec.on_orphan == "nullify":
            select.append(f"CASE WHEN {c} IN (SELECT {fk.parent_columns[0]} FROM s_{fk.parent}) "
                          f"THEN {c} END AS {c}")
        else:
            select.append(c)
    if spec.on_orphan == "quarantine":
        for fk in spec.foreign_keys:
            conds.append(f"{fk.columns[0]} IN (SELECT {fk.parent_columns[0]} FROM s_{fk.parent})")
    if spec.composite_key is not None:
        fk = spec.composite_key
        conds.append(f"({', '.join(fk.columns)}) IN (SELECT ({', '.join(fk.parent_columns)}) "
                     f"FROM s_{fk.parent})")
    where_sql = f" WHERE {' AND '.join(conds)}" if conds else ""
    parts.append(f"s_{spec.name} AS (SELECT {', '.join(select)} FROM k_{spec.name}{where_sql})")
    return ",\n".join(parts)


def stored_tables_sql(specs: list[TableSpec] = MARKETPLACE) -> str:
    """``WITH`` clause defining ``s_<table>``: the rows a load stores."""
    ctes = [CLEAN_GEOLOCATION_SQL.strip()] + [_stored_cte(s) for s in load_order(specs)]
    return "WITH\n" + ",\n".join(ctes) + "\n"


def _body(name: str) -> str:
    """Text of ``sql/<name>.sql`` with ``{{other}}`` replaced by that report's
    query as a subquery."""
    body = resources.files("mercato.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + _body(m.group(1)).rstrip() + ")", body)


def with_stored(body: str) -> str:
    """``body`` preceded by the stored-table expressions, merging its own
    ``WITH`` clause into theirs."""
    text = body.lstrip()
    if text[:4].upper() == "WITH":
        return stored_tables_sql().rstrip() + ",\n" + text[4:]
    return stored_tables_sql() + text


def report_sql(name: str) -> str:
    """The full reference query of report ``name``."""
    return with_stored(_body(name))


def available_reports() -> list[str]:
    d = resources.files("mercato.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))


def _input_name(spec: TableSpec) -> str:
    return "clean_geolocation" if spec.clean_locations else (spec.input or spec.name)


def load_report_sql(specs: list[TableSpec] = MARKETPLACE) -> str:
    """Per table: input rows, stored rows, rejected rows and nullified keys."""
    parts = []
    for s in load_order(specs):
        nullable = [f.columns[0] for f in s.foreign_keys] if s.on_orphan == "nullify" else []
        nulled = " + ".join(
            f"((SELECT count({c}) FROM k_{s.name}) - (SELECT count({c}) FROM s_{s.name}))"
            for c in nullable) or "0"
        parts.append(
            f"SELECT '{s.name}' AS table_name, (SELECT count(*) FROM {_input_name(s)}) AS rows_read, "
            f"(SELECT count(*) FROM s_{s.name}) AS rows_loaded, "
            f"(SELECT count(*) FROM d_{s.name}) - (SELECT count(*) FROM s_{s.name}) AS rows_rejected, "
            f"CAST({nulled} AS BIGINT) AS keys_nullified")
    return stored_tables_sql(specs) + "\nUNION ALL\n".join(parts)


def table_sizes_sql(names: list[str], specs: list[TableSpec] = MARKETPLACE) -> str:
    """Per table: rows stored and rows rejected by one whole load."""
    parts = [f"SELECT '{n}' AS table_name, (SELECT count(*) FROM s_{n}) AS rows_stored, "
             f"(SELECT count(*) FROM d_{n}) - (SELECT count(*) FROM s_{n}) AS rows_rejected"
             for n in names]
    return stored_tables_sql(specs) + "\nUNION ALL\n".join(parts)


# Dashboard view names and the report each one shows.
VIEW_REPORTS = [("items_info", "item_details"), ("order_info", "order_summary"),
                ("customer_unique_spending", "customer_spending"),
                ("customer_first_order", "customer_first_order"), ("time_order", "order_lead_times"),
                ("question1_join", "regional_sales")]
REGION_VIEW_NAMES = [("question1_center_west", "Center West"), ("question1_north", "North"),
                     ("question1_northeast", "Northeast"), ("question1_southeast", "Southeast"),
                     ("question1_south", "South")]


def view_counts_sql() -> str:
    """(view_name, n_rows) of the registered dashboard views."""
    parts = [f"SELECT '{v}' AS view_name, (SELECT count(*) FROM ({_body(r).rstrip()})) AS n_rows"
             for v, r in VIEW_REPORTS]
    top = _body("top_products_by_region").rstrip()
    parts += [f"SELECT '{v}', (SELECT count(*) FROM ({top}) WHERE region = '{reg}')"
              for v, reg in REGION_VIEW_NAMES]
    parts += [f"SELECT 'question6_join', (SELECT count(*) FROM ({_body('regional_flows').rstrip()}))",
              f"SELECT 'quality', (SELECT count(*) FROM ({_body('listing_quality').rstrip()}))"]
    return with_stored("\nUNION ALL\n".join(parts))
