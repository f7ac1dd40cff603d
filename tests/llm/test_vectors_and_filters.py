"""Vector links, clusters and the filter audit against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from clickflow.llm import centroids, filter_audit, near_vectors

VECTORS = "vec_id long, embedding array<float>, label int, node string, space int, vector string"


def vector_rows(groups: int = 12, seed: int = 4) -> list[tuple]:
    """Made-up vectors: tight and loose groups around random directions, a large
    group of near copies, exact copies and odd rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=8)
        for _ in range(6 if g else 90):
            rows.append((centre + rng.normal(size=8) * (0.02, 0.2, 0.4)[g % 3]).astype("f4").tolist())
    rows += [rows[0]] * 5 + [rows[95]] * 3
    rows = [(i, v, i % 2 if i > 150 else 0, "x", 1, None) for i, v in enumerate(rows)]
    odd = [None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [], [1.0] * 3, [2.0] * 3]
    rows += [(1000 + i, v, 0, "x", 1, None) for i, v in enumerate(odd)]
    rows += [(1020, rows[0][1], None, "x", 1, None), (1021, None, None, None, None, None), (None, rows[0][1], 0, None, None, None)]
    return rows + [(1030, rows[0][1], 0, "x", 1, None)] * 2


def plain_links(rows: list[tuple], least: float) -> list[tuple]:
    def cosine(a, b):
        if len(a) != len(b):
            return -1
        a, b = np.array(a, "f8"), np.array(b, "f8")
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    usable = [
        r[2] is not None and bool(r[1]) and None not in r[1] and bool(np.isfinite(r[1]).all()) and any(r[1]) for r in rows
    ]
    near = [
        [j for j, s in enumerate(rows) if j != i and usable[i] and usable[j] and r[2] == s[2] and cosine(r[1], s[1]) >= least]
        for i, r in enumerate(rows)
    ]
    out = []
    for i, r in enumerate(rows):
        reached, front = {i}, [i]
        while front:
            front = [j for k in front for j in near[k] if j not in reached and not reached.add(j)]
        out.append((r[0], len(near[i]), min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)))
    return out


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize(("cell", "task"), [(2048, 4096), (20, 16)])
def test_near_vectors_match_comparing_all_pairs(spark, monkeypatch, cell, task):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", cell)
    monkeypatch.setattr(near_vectors, "TASK_VECTORS", task)
    rows = vector_rows()
    for least in (0.93, 0.99):
        got = near_vectors.near_vectors(spark.createDataFrame(rows, VECTORS), least).collect()
        assert in_order(got) == in_order(plain_links(rows, least))


def test_near_copies_are_counted_without_comparing_them(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 50)
    rng = np.random.default_rng(6)
    copies = (np.ones(16) + rng.normal(size=(1000, 16)) * 0.01).astype("f4")
    table = spark.createDataFrame([(i, v.tolist(), 7) for i, v in enumerate(copies)], "vec_id long, embedding array<float>, label int")
    vectors = near_vectors.distinct_vectors(near_vectors.comparable(table))
    cells = near_vectors.placed(vectors, near_vectors.choose_pivots(vectors, 0.374), 0.374)
    assert cells.where("ball").count() == 1000 and near_vectors.links(near_vectors.dealt(cells), 0.93).count() == 0
    got = near_vectors.near_vectors(table).select("n_links", "component_id").distinct().collect()
    assert [tuple(r) for r in got] == [(999, 0)]


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert near_vectors.near_vectors(none).count() == 0
    assert centroids.cluster(none).count() == 0


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(8)
    vectors = [v.tolist() for v in rng.normal(size=(150, 4))] + [[0.5, 0.5, 0.5, 0.5]] * 20
    rows = [(i, v, 0, "x", 1, None) for i, v in enumerate(vectors)]
    odd = [(500, None, 0, "x", 1, None), (501, [1.0] * 3, 0, "x", 1, None), (502, [1.0, None, 1.0, 1.0], 0, "x", 1, None)]
    got = centroids.cluster(spark.createDataFrame(rows + odd, VECTORS), clusters=5, rounds=2, width=4).collect()
    whole = np.floor(np.array(vectors, "f4").astype("f8") * 64).astype("i8")
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [whole[i].tolist() for i in order[:5]]
    for move in range(3):
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centres] for v in whole.tolist()]
        nearest = [d.index(min(d)) for d in apart]
        for c in range(5) if move < 2 else ():
            own = [v for v, n in zip(whole.tolist(), nearest, strict=True) if n == c]
            centres[c] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centres[c]
    distance = [min(d) for d in apart]
    inertia = [sum(d for d, n in zip(distance, nearest, strict=True) if n == c) for c in range(5)]
    want = [(i, nearest[i], distance[i], inertia[nearest[i]], sum(distance), centres[nearest[i]]) for i in range(len(rows))]
    assert sorted(tuple(r) for r in got) == want


def test_fewer_vectors_than_clusters(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0, "", 0, ""), (2, [5.0, 2.0], 0, "", 0, "")], VECTORS)
    got = centroids.cluster(rows, clusters=16, width=2).collect()
    assert {r["distance"] for r in got} == {0} and {r["cluster"] for r in got} == {0, 1}


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts() -> list[str | None]:
    rng = np.random.default_rng(9)
    letters = list("aabbcde \n\tÄé\U0001f600Zq#")
    texts = ["".join(rng.choice(letters, n)) for n in (0, 1, 5, 80, 700, 9000)]
    long = "x" * 40
    texts += [None, "", " ", "a", " a", "a ", f"{long}a {long}b {long}a {'x' * 15} {'x' * 16} {'x' * 17}", "é" * 9 + " " + "é" * 9]
    return texts + ["ab" * 8 + "c " + "ab" * 8 + "d", "one two " * 30_000, "\x1f \x1f\x00 \x00", "    x"]


def test_text_facts_match_plain_counts():
    texts = odd_texts()
    for part in (pa.array(texts), pa.array(["before", *texts, "after"])[1:-1]):
        facts = filter_audit.text_facts(part)
        for i, text in enumerate(texts):
            words = WORD.findall(text or "")
            want = (
                len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""),
                len(re.findall(r"[#$%&*|]", text or "")),
            )
            assert tuple(int(facts[f][i]) for f in filter_audit.FACTS) == want, repr(text)[:80]


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(filter_audit.xxhash, "xxh64_intdigest", lambda word: 1)
    words = ["y" * 8 + "z" * 8 + str(i % 7) * 3 for i in range(50)]
    assert filter_audit.text_facts(pa.array([" ".join(words)]))["distinct_words"].tolist() == [7]


def test_filter_audit_matches_applying_every_order(spark):
    rng = np.random.default_rng(10)
    texts = [
        " ".join(rng.choice([f"w{i}" for i in range(k)], n)) + end
        for n in (10, 60, 70) for k in (5, 2000) for end in ("", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    ]
    rows = [(i, texts[i % len(texts)], ("a", "b", "", None)[i % 4], "x") for i in range(60)]
    rows += [(70, None, "a", "x"), (71, "", None, "x"), (None, texts[0], "a", "x"), (0, texts[0], "a", "x")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)] + [(99, 1, 1), (None, 1, 1)]
    got = filter_audit.every_order(
        filter_audit.failure_counts(
            spark.createDataFrame(rows, "doc_id long, text string, source string, part string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        )
    ).collect()
    first: dict[str, int] = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({i for i, *v in labels if v[k]} - {None} for k in (0, 1))
    failed = []
    for i, text, source, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        failed.append((source or "", {f for f, bad in fails.items() if bad}, i in good, i in toxic))
    want, shapley = {}, {}
    for part, order in itertools.product({f[0] for f in failed}, itertools.permutations("ABCDE")):
        left = [f for f in failed if f[0] == part]
        for step, name in enumerate(order, 1):
            gone = [f for f in left if name in f[1]]
            left = [f for f in left if name not in f[1]]
            all_failing = [f for f in failed if f[0] == part and name in f[1]]
            want[part, "".join(order), step] = [
                len(left), len(gone), len(all_failing) - len(gone), sum(f[1] == {name} for f in all_failing),
                sum(f[2] for f in gone), sum(f[3] for f in gone),
            ]
            shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == {
        k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in want.items()
    }


def test_audit_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.every_order(filter_audit.failure_counts(none, labels)).count() == 0
