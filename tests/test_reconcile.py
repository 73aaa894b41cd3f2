"""Pairing, grouping and medians against brute-force Python."""

from __future__ import annotations

import random
import re
import statistics
from collections import defaultdict
from datetime import date
from ledgerloom.operators import ids
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.stats import group_median

LEDGER = "id bigint, date date, description string, amount double"


def greedy(bank, client, days):
    taken, pairs = set(), []
    for b in sorted((r for r in bank if r[3] is not None), key=lambda r: (r[1], r[0])):
        cands = [c for c in client if c[3] == b[3] and c[0] not in taken and abs((c[1] - b[1]).days) <= days]
        if not cands:
            continue
        c = min(cands, key=lambda c: (abs((c[1] - b[1]).days), c[1], c[0]))
        taken.add(c[0])
        pairs.append((b[0], c[0], b[1], c[1], b[3], (c[1] - b[1]).days))
    return sorted(pairs)


WORDS = re.compile(r"(?<!\w)(?:invoice\s+[0-9]+|ref\s+[a-z0-9]+)(?!\w)", re.IGNORECASE)


def by_reference(bank, client):
    """Pairs found one reference at a time: equal amounts first, then the rest by id."""
    groups = defaultdict(lambda: ([], []))
    for side, rows in enumerate((bank, client)):
        for row in sorted(rows):
            if found := WORDS.search(row[2]):
                groups[" ".join(found[0].lower().split())][side].append(row)
    pairs = []
    for name, (left, right) in groups.items():
        for equal in (True, False):
            for b in list(left):
                c = next((c for c in right if not equal or (b[3] is not None and b[3] == c[3])), None)
                if c:
                    pairs.append((b[0], c[0], name, b[1], c[1], b[3], c[3]))
                    left.remove(b)
                    right.remove(c)
    return sorted(pairs, key=lambda p: p[0])


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_long_chain(spark):
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)] + [("z1", "z2"), ("z2", "y")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == union_find(edges)


def test_group_median(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "c"]), float(rng.randint(-50, 50)), i) for i in range(501)]
    got = {r.g: r.median for r in group_median(spark.createDataFrame(rows, "g string, v double, id bigint"),
                                                ["g"], "v").collect()}
    for g in "abc":
        assert got[g] == statistics.median([v for k, v, _ in rows if k == g])
