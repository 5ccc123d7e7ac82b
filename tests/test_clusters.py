import random

from shortfall.operators import clusters as C


def _union_find(codes, edges):
    parent = {c: c for c in codes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_entity = {}
    for code, entity in edges:
        by_entity.setdefault(entity, []).append(code)
    for members in by_entity.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for c in codes:
        comps.setdefault(find(c), []).append(c)
    return {c: min(members) for members in comps.values() for c in members}


def test_labels_equal_union_find(spark):
    rnd = random.Random(11)
    # Made-up products linked to licenses and manufacturers, with a long chain
    # (each product shares an entity only with the next) and one hub.
    codes = [f"P{i:04d}" for i in range(300)]
    edges = set()
    for i in range(0, 60):
        edges.add((codes[i], f"L:{i}"))
        edges.add((codes[i + 1], f"L:{i}"))
    for c in codes[100:160]:
        edges.add((c, "M:HUB"))
    for _ in range(120):
        c = rnd.choice(codes[160:])
        edges.add((c, f"M:{rnd.randint(0, 60)}"))
    nodes = spark.createDataFrame([(c,) for c in codes], "drug_code string")
    e = spark.createDataFrame(sorted(edges), "drug_code string, entity string")
    got = {r["drug_code"]: r["cluster_id"] for r in C.connected_labels(nodes, e).collect()}
    assert got == _union_find(codes, sorted(edges))


def test_clusters_from_master(spark):
    # Made-up master rows: A and B share a license, B and C a manufacturer.
    rows = [("A", "L1", "m1", "G1"), ("B", "l1 ", "M2", "G2"), ("C", None, "m2", "G1"), ("D", None, None, "G3")]
    m = spark.createDataFrame(rows, "drug_code string, license_no string, manufacturer string, shortage_group_key string")
    got = {r["drug_code"]: (r["cluster_id"], r["cluster_size"], r["cluster_groups"]) for r in C.substitute_clusters(m).collect()}
    assert got == {"A": ("A", 3, 2), "B": ("A", 3, 2), "C": ("A", 3, 2), "D": ("D", 1, 1)}
