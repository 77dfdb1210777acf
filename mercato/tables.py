"""Declarative table specifications.

A spec lists, per table, its ordered columns with declared types, its primary
key, its foreign keys and what to do with rows whose foreign key has no parent.
The marketplace data set ships as ``marketplace.yaml`` beside this module.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from importlib import resources

import yaml
from pyspark.sql import types as T

# Declared type names and the Spark type each one is stored as.
TYPE_NAMES = {
    "VARCHAR": T.StringType(),
    "CHAR": T.StringType(),
    "SMALLINT": T.ShortType(),
    "BOOLEAN": T.BooleanType(),
    "INTEGER": T.IntegerType(),
    "FLOAT": T.DoubleType(),
    "DOUBLE": T.DoubleType(),
    "DATETIME": T.TimestampNTZType(),
    "TIMESTAMP": T.TimestampNTZType(),
    "TEXT": T.StringType(),
}

_DECLARED = re.compile(r"^\s*([A-Za-z]+)\s*(?:\(?\s*(\d+)\s*\)?)?\s*$")


@dataclass(frozen=True)
class Column:
    name: str
    declared: str
    spark_type: T.DataType
    width: int | None = None


def parse_type(name: str, declared: str) -> Column:
    """Parse ``NAME`` or ``NAME length`` into a column with its Spark type."""
    m = _DECLARED.match(str(declared))
    if not m or m.group(1).upper() not in TYPE_NAMES:
        raise ValueError(f"column {name}: unknown declared type {declared!r}")
    base = m.group(1).upper()
    width = int(m.group(2)) if m.group(2) else None
    if width is not None and base not in ("VARCHAR", "CHAR"):
        raise ValueError(f"column {name}: {base} takes no length")
    return Column(name, str(declared), TYPE_NAMES[base], width)


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass
class TableSpec:
    name: str
    columns: list[Column]
    primary_key: list[str] = field(default_factory=list)
    foreign_keys: list[ForeignKey] = field(default_factory=list)
    composite_key: ForeignKey | None = None
    on_orphan: str = "quarantine"
    input: str | None = None
    na_values: list[str] = field(default_factory=list)
    separator: str = ","
    explode_on: str | None = None
    explode_as: str | None = None
    clean_locations: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def parents(self) -> set[str]:
        keys = list(self.foreign_keys) + ([self.composite_key] if self.composite_key else [])
        return {k.parent for k in keys}


def _split_ref(ref: str) -> tuple[str, str]:
    parent, _, column = str(ref).partition(".")
    if not column:
        raise ValueError(f"foreign key {ref!r} must read parent.column")
    return parent, column


def spec_from_dict(d: dict) -> TableSpec:
    cols = [parse_type(n, t) for n, t in d["columns"].items()]
    fks = []
    for col, ref in (d.get("foreign_keys") or {}).items():
        parent, pcol = _split_ref(ref)
        fks.append(ForeignKey((col,), parent, (pcol,)))
    composite = None
    if d.get("composite_foreign_key"):
        c = d["composite_foreign_key"]
        composite = ForeignKey(tuple(c["columns"]), c["parent"], tuple(c["parent_columns"]))
    policy = d.get("on_orphan", "quarantine")
    if policy not in ("quarantine", "nullify"):
        raise ValueError(f"table {d['name']}: on_orphan must be quarantine or nullify")
    spec = TableSpec(
        name=d["name"], columns=cols, primary_key=list(d.get("primary_key") or []),
        foreign_keys=fks, composite_key=composite, on_orphan=policy,
        input=d.get("input", d["name"]), na_values=[str(v) for v in d.get("na_values") or []],
        separator=d.get("separator", ","), explode_on=d.get("explode_on"),
        explode_as=d.get("explode_as"), clean_locations=bool(d.get("clean_locations", False)))
    missing = [k for k in spec.primary_key if k not in spec.column_names]
    if missing:
        raise ValueError(f"table {spec.name}: key columns {missing} are not declared")
    return spec


def load_specs(text: str | None = None) -> list[TableSpec]:
    """Parse a YAML spec; without text, the marketplace spec shipped here."""
    if text is None:
        text = resources.files("mercato").joinpath("marketplace.yaml").read_text("utf-8")
    doc = yaml.safe_load(text)
    return [spec_from_dict(t) for t in doc["tables"]]


def load_order(specs: list[TableSpec]) -> list[TableSpec]:
    """Order tables so that every parent comes before its children.

    Tables keep their listed order where the keys allow it; a cycle is an error.
    """
    by_name = {s.name: s for s in specs}
    done: list[TableSpec] = []
    state: dict[str, int] = {}

    def visit(s: TableSpec, path: tuple[str, ...]) -> None:
        if state.get(s.name) == 2:
            return
        if state.get(s.name) == 1:
            raise ValueError("foreign keys form a cycle: " + " -> ".join(path + (s.name,)))
        state[s.name] = 1
        for p in sorted(s.parents, key=lambda n: [x.name for x in specs].index(n)
                        if n in by_name else -1):
            if p not in by_name:
                raise ValueError(f"table {s.name}: parent table {p} is not declared")
            if p != s.name:
                visit(by_name[p], path + (s.name,))
        state[s.name] = 2
        done.append(s)

    for s in specs:
        visit(s, ())
    return done


MARKETPLACE = load_specs()
SPECS = {s.name: s for s in MARKETPLACE}
