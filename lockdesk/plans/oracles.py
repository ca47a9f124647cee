"""Reference SQL (DuckDB dialect) for queries whose result SQL can state, kept beside the jobs.

Each ``sql/<query>.sql`` file reads the raw feeds as views named after them; the tests compare
the Spark job with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _raw(dirs=(SQL_DIR,)) -> dict[str, str]:
    out = {}
    for d in dirs:
        for name in sorted(os.listdir(d)):
            if name.endswith(".sql"):
                with open(os.path.join(d, name)) as fh:
                    out[name[:-4]] = fh.read()
    return out


def _uses(text: str) -> list[tuple[str, dict, str]]:
    """``-- uses: a, b[A=2026-09-10] AS b_0910`` -> [(name, params, alias), ...]."""
    out = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            for item in line[len("-- uses:"):].split(","):
                item = item.strip()
                if not item:
                    continue
                alias = None
                if " AS " in item:
                    item, alias = [x.strip() for x in item.split(" AS ")]
                params = {}
                if "[" in item:
                    item, rest = item.split("[", 1)
                    for kv in rest.rstrip("]").split(";"):
                        k, v = kv.split("=")
                        params[k.strip()] = v.strip()
                out.append((item.strip(), params, alias or item.strip()))
    return out


def _defaults(text: str) -> dict:
    for line in text.splitlines():
        if line.startswith("-- params:"):
            return dict(kv.strip().split("=") for kv in line[len("-- params:"):].split(",") if kv.strip())
    return {}


def _derive(params: dict) -> dict:
    """Add the dates a business date implies: next day (A1) and twelve months back (A12)."""
    import datetime as dt
    out = dict(params)
    if "A" in out:
        a = dt.date.fromisoformat(out["A"])
        out.setdefault("A1", (a + dt.timedelta(days=1)).isoformat())
        y, m = divmod(a.month - 1 - 12, 12)
        out.setdefault("A12", dt.date(a.year + y, m + 1, a.day).isoformat())
    return out


def _body(text: str, params: dict) -> str:
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()
    for k, v in params.items():
        body = body.replace("{" + k + "}", v)
    return body


def _compose(name: str, raw: dict[str, str], inherited: dict | None = None) -> str:
    """A query's SQL with the queries it builds on inlined as CTEs.

    A file names what it builds on in a ``-- uses:`` line (optionally with parameters and an
    alias) and declares its own parameter defaults in ``-- params:``; parameters flow down to
    the files it uses unless overridden there.
    """
    text = raw[name]
    params = _derive({**_defaults(text), **(inherited or {})})
    uses = _uses(text)
    body = _body(text, params)
    if not uses:
        return body
    ctes = ", ".join(f"{alias} AS ({_compose(u, raw, {**params, **p} if p else params)})"
                     for u, p, alias in uses)
    if body.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + ctes + ", " + body[len("WITH RECURSIVE "):]
    if body.upper().startswith("WITH "):
        return "WITH " + ctes + ", " + body[5:]
    return "WITH " + ctes + " " + body


def all_sql(extra_dirs=()) -> dict[str, str]:
    """Reference SQL per query name (files starting with ``_`` are shared building blocks).

    ``extra_dirs`` adds folders of further SQL files that may build on these.
    """
    raw = _raw((SQL_DIR, *extra_dirs))
    return {n: _compose(n, raw) for n in raw if not n.startswith("_")}
