"""DuckDB reference queries that state what each answer must be.

Each ``<name>.sql`` file beside the code that computes ``<name>`` is a
DuckDB query over views named after the stored tables (``log_lines``,
``log_files``, ``text_lines``, ``documents``). It shares no code with the
Spark side: the regular expressions are RE2, the functions DuckDB's.
A first line ``-- uses: requests`` (or ``tokens``) asks for the shared
parse of log lines (or cut of text lines) as a leading CTE.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ["sources", "operators", "plans", "streaming"]
_SHARED = {
    "requests": _ROOT / "operators" / "request_fields.sql",
    "tokens": _ROOT / "operators" / "text_tokens.sql",
}


def _find(name: str) -> Path:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(f"no reference query named {name!r}")


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``."""
    body = _find(name).read_text()
    first = body.splitlines()[0]
    if not first.startswith("-- uses: "):
        return body
    cte = first[len("-- uses: "):].strip()
    shared = _SHARED[cte].read_text()
    rest = "\n".join(line for line in body.splitlines()[1:] if not line.startswith("--"))
    rest = rest.lstrip()
    if rest.upper().startswith("WITH "):
        return f"WITH {cte} AS (\n{shared}\n),\n{rest[5:]}"
    return f"WITH {cte} AS (\n{shared}\n)\n{rest}"


def available() -> list[str]:
    shared = {p.stem for p in _SHARED.values()}
    names = []
    for folder in _FOLDERS:
        names += [p.stem for p in sorted((_ROOT / folder).glob("*.sql")) if p.stem not in shared]
    return names
