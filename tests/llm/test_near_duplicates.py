"""SimHash and embedding near-duplicates against comparisons of all pairs."""

import numpy as np
import xxhash

from kwtally.llm import simhash
from kwtally.llm.embedding_dedup import near_duplicate_vectors


def components(ids, close):
    """Smallest id reachable from each id, by walking all pairs."""
    best = {}
    for start in sorted(ids):
        todo = [start] if start not in best else []
        while todo:
            at = todo.pop()
            best[at] = start
            todo += [x for x in ids if x not in best and x not in todo and close(at, x)]
    return best


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 7)
    draw = np.random.default_rng(1)
    words = [f"w{i}" for i in range(500)] + ["É", "x y", "Zürich"]
    base = [" ".join(draw.choice(words, 300)) for _ in range(12)]
    texts = [None, "", " \t\n", "one", "ONE", "a b", "a b c d"] + base + base[:3]
    for text in base[:6]:
        for _ in range(15):
            changed = text.split(" ")
            changed[draw.integers(300)] = "new"
            texts.append(" ".join(changed))
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "one", "x")], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    groups = components(prints, lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 3)
    assert len(set(groups.values())) < len(rows) - 20
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    kept = simhash.one_of_each_group(docs.where("doc_id is not null"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("kwtally.llm.embedding_dedup.SLICE_ROWS", 9)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 16))
    vectors = [c + draw.normal(size=16) * s for c in centres for s in [0.08] * 25 + [0.5] * 5]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(10)]
    good = list(rows)
    odd = [[0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [], None]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd * 2)] + [(3000, rows[0][1], None), (3001, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in good}
    label = {i: x for i, _, x in good}
    close = lambda a, b: a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98
    groups = components(unit, close)
    want = {i: (0, i, True) for i, _, _ in rows}
    want |= {i: (sum(close(i, j) for j in unit), g, g == i) for i, g in groups.items()}
    assert sum(n for n, _, _ in want.values()) > 300
    assert {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()} == want


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(table).count() == 0
