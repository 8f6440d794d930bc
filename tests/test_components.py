"""Origin clusters compared with a brute-force union-find on hand-made rows (invented values)."""

from onomast.plans.cooccurrence import origin_components, origin_pair_counts
from onomast.sources.tables import CLEAN_SCHEMA

ROWS = [
    ("a", ["x", "y"], ["latin", "greek"], 1.0),
    ("b", ["f"], ["greek", "norse"], None),
    ("c", None, ["Latin"], 0.0),
    ("d", ["m"], ["zulu", None, "zulu"], 2.0),
    ("e", ["m"], [], 0.0),
    (None, ["f"], None, None),
    ("g", ["f"], ["", "zulu"], 1.0),
    ("h", ["f"], ["celtic", "norse", "celtic"], 1.0),
    ("h", ["f"], ["celtic", "norse", "celtic"], 1.0),
    ("i", ["f"], ["solo"], 1.0),
    ("j", ["f"], [" latin", "Latin", "slavic"], 1.0),
]


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for _, _, origins, _ in rows:
        vals = [v for v in (origins or []) if v is not None]
        for v in vals:
            parent.setdefault(v, v)
        for v in vals[1:]:
            a, b = find(vals[0]), find(v)
            if a != b:
                lo, hi = sorted([a, b], key=lambda s: s.encode())
                parent[hi] = lo
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for v in members:
            out[v] = (smallest, len(members))
    return out


def test_components_match_union_find(spark):
    clean = spark.createDataFrame(ROWS, CLEAN_SCHEMA)
    got = {r.origin: (r.component, r.size) for r in origin_components(clean).collect()}
    assert got == brute_force(ROWS)


def test_pair_counts_match_brute_force(spark):
    clean = spark.createDataFrame(ROWS, CLEAN_SCHEMA)
    want = {}
    for _, _, origins, _ in ROWS:
        vals = sorted({v for v in (origins or []) if v is not None}, key=lambda s: s.encode())
        for i, a in enumerate(vals):
            for b in vals[i + 1:]:
                want[(a, b)] = want.get((a, b), 0) + 1
    got = {(r.origin_a, r.origin_b): r.rows for r in origin_pair_counts(clean).collect()}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    chain = [(f"n{i}", ["f"], [f"o{i:03d}", f"o{i + 1:03d}"], 1.0) for i in range(150)]
    got = {r.origin: (r.component, r.size) for r in origin_components(spark.createDataFrame(chain, CLEAN_SCHEMA)).collect()}
    assert got == {f"o{i:03d}": ("o000", 151) for i in range(151)}
