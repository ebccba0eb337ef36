"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes the job's result from views named after
the raw tables, independently of the Spark plan; the tests compare the two.
A file whose first line is ``-- uses: a, b`` reads the results of jobs ``a``
and ``b``; :func:`reference_sql` inlines those as common table expressions,
so every returned query reads the raw tables only.
"""

from __future__ import annotations

from importlib import resources


def _files() -> dict[str, str]:
    folder = resources.files("starmart.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0]
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return []


def _closure(files: dict[str, str], name: str) -> list[str]:
    """Jobs ``name`` reads, directly or not, each after the jobs it reads."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _uses(files[n]):
            if d not in order:
                visit(d)
                order.append(d)

    visit(name)
    return order


def reference_sql() -> dict[str, str]:
    """Job name -> self-contained SQL text for every reference query shipped with the package."""
    files = _files()
    out = {}
    for name, text in files.items():
        deps = _closure(files, name)
        if not deps:
            out[name] = text
            continue
        ctes = ",\n".join(f"{d} AS (\n{files[d]}\n)" for d in deps)
        out[name] = f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"
    return out
