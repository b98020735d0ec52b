"""SQL statements of the warehouse tables, restated from their definitions (DuckDB dialect).

They run over views named after the raw sources and, where a table builds on
them, the stored tables loan_milestones and repayment_allocation.  They serve as an
independent statement of what each Spark job returns: plain joins and correlated sums where the
jobs use windows and interval arithmetic.  `statement(name)` gives one
complete statement; `names()` lists the tables that have one.
"""

from __future__ import annotations

from importlib.resources import files

_VIEWS = "warehouse_views"


def _read(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text()


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def names() -> list[str]:
    found = [p.name[:-4] for p in files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in found if n != _VIEWS)


def statement(name: str) -> str:
    """The full statement for one table: the shared definitions, then its own query."""
    views = _body(_read(_VIEWS))
    query = _body(_read(name))
    if query[:4].upper() == "WITH":
        return f"WITH {views},\n{query[4:].lstrip()}"
    return f"WITH {views}\n{query}"
