"""A literal, file-by-file re-implementation of the load rules in plain Python.

Used only by tests, on small inputs, as the brute-force answer that the
single-plan Spark load must equal.
"""

from __future__ import annotations

KEY = ("date", "description", "amount")


def _key(row, nulls_equal):
    k = tuple(row[c] for c in KEY)
    if not nulls_equal and any(v is None for v in k):
        return None
    return k


def simulate_loads(ledger, files, keep="last", nulls_equal=False, collapse_start=False):
    """ledger: list of dicts with id; files: list of lists of row dicts (no id),
    in arrival order. Returns the final ledger as a list of dicts in id order."""
    rows = sorted((dict(r) for r in ledger), key=lambda r: r["id"])
    if collapse_start:
        seen, kept = set(), []
        for r in rows:
            k = _key(r, nulls_equal)
            if k is not None and k in seen:
                continue
            if k is not None:
                seen.add(k)
            kept.append(r)
        rows = kept
    for batch in files:
        if not batch:
            continue
        m = max((r["id"] for r in rows), default=0)
        if keep == "last":
            combined = rows + [dict(r) for r in batch]
            seen, out = set(), []
            for r in reversed(combined):
                k = _key(r, nulls_equal)
                if k is not None and k in seen:
                    continue
                if k is not None:
                    seen.add(k)
                out.append(r)
            rows = list(reversed(out))
        else:
            seen = {_key(r, nulls_equal) for r in rows} - {None}
            for r in batch:
                k = _key(r, nulls_equal)
                if k is not None and k in seen:
                    continue
                if k is not None:
                    seen.add(k)
                rows.append(dict(r))
        for i, r in enumerate(rows):
            r["id"] = m + i + 1
    return rows
