"""DuckDB reference SQL for the jobs, used to test them.

Each ``<query>.sql`` file holds the final SELECT of one query over the raw
tables (registered as views under their names). Files may start with
``-- uses: a, b`` naming shared building blocks from ``_<name>.sql`` files,
which are prefixed as common table expressions in dependency order.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "-- uses:"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_PREFIX):
        return []
    return [u.strip() for u in first[len(_PREFIX):].split(",") if u.strip()]


def _blocks(names: list[str], seen: list[str]) -> list[str]:
    for n in names:
        if n in seen:
            continue
        _blocks(_uses(_read(f"_{n}.sql")), seen)
        if n not in seen:
            seen.append(n)
    return seen


def build(query: str) -> str:
    """The complete SQL statement of ``query``."""
    body = _read(f"{query}.sql")
    order = _blocks(_uses(body), [])
    ctes = []
    for n in order:
        text = "\n".join(line for line in _read(f"_{n}.sql").splitlines()
                         if not line.startswith(_PREFIX)).strip()
        ctes.append(f"{n} AS (\n{text}\n)")
    tail = "\n".join(line for line in body.splitlines() if not line.startswith(_PREFIX)).strip()
    if not ctes:
        return tail.rstrip(";")
    if tail[:5].upper() == "WITH ":
        return f"WITH {', '.join(ctes)},\n{tail[5:]}".rstrip(";")
    return f"WITH {', '.join(ctes)}\n{tail}".rstrip(";")


def reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by query name."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {n: build(n) for n in names}
