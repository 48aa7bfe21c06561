import numpy as np
from encore.llm import embedding_links
from encore.llm.embedding_links import near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, id string, component string"


def brute_force(rows, threshold=0.98):
    def sound(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    linked = {r[0]: set() for r in rows}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[2] is not None and a[2] == b[2] and sound(a[1]) and sound(b[1]) and len(a[1]) == len(b[1]):
                x, y = np.float32(a[1]).astype(float), np.float32(b[1]).astype(float)
                if x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= threshold:
                    linked[a[0]].add(b[0])
                    linked[b[0]].add(a[0])
    out = {}
    for v in linked:
        seen, todo = {v}, [v]
        while todo:
            for w in linked[todo.pop()] - seen:
                seen.add(w)
                todo.append(w)
        out[v] = (len(linked[v]), min(seen), v == min(seen))
    return out


def made_up_vectors():
    rng = np.random.default_rng(5)
    rows, centres = [], rng.normal(size=(6, 24))
    for i in range(260):
        noise = rng.choice([0.0, 0.1, 0.15, 0.2])
        v = centres[i % 6] + noise * rng.normal(size=24)
        rows.append((i, [float(x) for x in v * rng.choice([1, 3])], int(i % 6 > 2)))
    rows += [(300 + i, rows[6][1], 0) for i in range(40)]
    rows += [(400, None, 0), (401, [0.0] * 24, 0), (402, rows[0][1], None), (403, [None] + rows[0][1][1:], 0)]
    rows += [(404, [float("nan")] * 24, 0), (405, [float("inf")] * 24, 0), (406, [], 0), (407, rows[0][1][:5], 0)]
    return rows


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK_VECTORS", 40)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_embeddings(table).collect()}
    assert got == brute_force(rows)


def test_error_bound_holds():
    rng = np.random.default_rng(1)
    v = rng.normal(size=(80, 16))
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    codes, scale, residue, length = embedding_links.quantise(unit)
    near = embedding_links._code_product(codes, codes) * scale[:, None] * scale
    assert (np.abs(near - unit @ unit.T) <= residue[:, None] * length + residue + 1e-12).all()


def test_empty_table(spark):
    assert near_duplicate_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
