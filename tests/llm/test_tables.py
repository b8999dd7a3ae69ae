"""Whitening, dataset manifests and line removal against brute force on small made-up tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardioscope.llm import line_runs, merkle, queries, whitening


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def lower_capitals(text):
    return text and re.sub("[A-Z]", lambda m: m[0].lower(), text)


# --- whitening ---------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, deviation string"


def made_up_vectors(rows: int, size: int = 6, reach: float = 1.0) -> list[tuple]:
    draw = np.random.default_rng(rows)
    values = draw.normal(size=(rows, size)) @ draw.normal(size=(size, size)) * reach
    return [(i, [float(np.float32(x)) for x in row], "clash") for i, row in enumerate(values)]


@pytest.mark.parametrize("reach", [1.0, 3e9])
def test_whitened_components_equal_plain_covariance(spark, reach):
    """Also for entries so large that products leave 64 bits, next to a common vector and odd rows."""
    good = [*made_up_vectors(700, reach=reach), (700, [0.5] * 6, None), (701, [0.5] * 6, None), (701, [0.5] * 6, None)]
    odd = [(800, None, "x"), (801, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (802, [float("nan")] * 6, "x"), (803, [float("inf")] * 6, "x"),
           (804, [], "x"), (805, [1.0, 2.0], "x")]
    table = spark.createDataFrame(good + odd, VECTORS).repartition(3)
    fitted = whitening.fit_whitening(table, components=4)
    got = defaultdict(list)
    for row in whitening.whiten(table, fitted).collect():
        got[row.vec_id].append((int(row.deviation), row.whitened))
    assert sorted(i for i in got for _ in got[i]) == sorted(i for i, *_ in good)

    steps = [[int(np.floor(x * 64)) + 1_000_000 for x in vector] for _, vector, _ in good]
    n, sums = len(steps), [sum(column) for column in zip(*steps)]
    apart = np.array([[(n * x - s) / n for x, s in zip(row, sums)] for row in steps])
    variance, axes = np.linalg.eigh(apart.T @ apart / n)
    expected = (apart @ axes / np.sqrt(variance))[:, ::-1][:, :4]
    found = np.array([got[i][0][1] for i, *_ in good])
    signs = np.sign((expected * found).sum(axis=0))
    assert np.allclose(found * signs, expected, atol=1e-8)
    assert fitted.explained == pytest.approx((variance[::-1] / variance.sum())[:4])
    assert [got[i][0][0] for i, *_ in good] == [sum((n * x - s) ** 2 for x, s in zip(row, sums)) for row in steps]
    assert whitening.identity_error(table, fitted) < 1e-9


def test_vectors_without_variance(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], "x"), (2, [0.5, 0.25], "x")], VECTORS)
    fitted = whitening.fit_whitening(one)
    assert len(fitted.axes) == 0 and [r.whitened for r in whitening.whiten(one, fitted).collect()] == [[], []]
    flat = spark.createDataFrame([(1, [0.5, 0.25], "x"), (2, [0.75, 0.25], "x")], VECTORS)
    assert len(whitening.fit_whitening(flat).axes) == 1
    assert whitening.fit_whitening(one.limit(0)) is None


# --- manifest ----------------------------------------------------------------


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, proof, folded root) of (id, group, digest, current) rows, level by level."""
    def levels(digests: list[str]) -> list[list[str]]:
        found = [digests]
        while len(found[-1]) > 1:
            found.append([sha256(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
        return found

    groups = defaultdict(list)
    for i, group, digest, current in rows:
        groups[group].append((i is not None, i or 0, digest, current))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([row[2] for row in sorted(groups[name])]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    result = []
    for number, name in enumerate(names):
        for place, (known, i, digest, current) in enumerate(sorted(groups[name])):
            siblings = []
            for tree, node in ((trees[name], place), (top, number)):
                for level in tree[:-1]:
                    start = node - node % 16
                    left, right = level[start:node], level[node + 1:start + 16]
                    siblings += left + right
                    current = sha256(*left, current, *right)
                    node //= 16
            result.append((i if known else None, digest, trees[name][-1][0], top[-1][0], sha256(*siblings), current))
    return sorted(result, key=str)


def test_manifest_equals_a_tree_built_in_memory(spark):
    """One group of several blocks, groups of one row, more groups than a run holds, null and repeated ids."""
    rows = [(i, "big" if i % 3 else f"s{i % 60}", sha256(str(i)), sha256(str(i), "x" * (i % 7 == 0))) for i in range(14_000)]
    rows += [(None, None, sha256("a"), sha256("b")), (5, None, sha256("c"), sha256("c")), (5, None, sha256("c"), sha256("c")),
             (7, "", sha256("d"), sha256("d")), (8, "é", sha256("e"), sha256("e"))]
    table = spark.createDataFrame(rows, "id long, group string, digest string, current string").repartition(5)
    got = merkle.manifest(table).collect()
    expected = plain_manifest(rows)
    assert sorted((tuple(row)[:6] for row in got), key=str) == expected
    assert all(row.verified == (row.folded_root == row.root) for row in got)
    assert sum(not row.verified for row in got) == sum(digest != current for _, _, digest, current in rows)
    assert merkle.manifest(table.limit(0)).count() == 0
    alone = merkle.manifest(table.where("group = 'é'")).first()
    assert (alone.leaf, alone.subroot, alone.root, alone.proof_sha256) == (rows[-1][2], rows[-1][2], rows[-1][2], sha256())


def test_leaves_tell_values_apart(spark):
    row = spark.createDataFrame([(1, None, "1:é")], "a long, b string, c string").select(merkle.leaf_digest(F.col("a"), F.col("b"), F.col("c")))
    assert row.first()[0] == sha256("1:1", "-", "4:1:é")


def test_manifest_notices_lost_capitals(spark, tmp_path):
    rows = [(i, "s", "en", 3, "Ab" if i % 2 else "ab") for i in range(60)] + [(60, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {row.doc_id: row.verified for row in queries.dataset_manifest(spark, str(tmp_path)).collect()}
    assert got == {i: not (zlib.crc32(str(i).encode()) % 5 == 0 and text == "Ab") for i, *_, text in rows}


# --- lines in many documents -------------------------------------------------


def line_key(line: str) -> str:
    return lower_capitals(line.strip(" \t\n\v\f\r"))


def test_lines_in_many_documents_go(spark):
    draw = np.random.default_rng(5)
    texts = ["\n".join(f"{' ' * draw.integers(3)}{'Line' if draw.integers(2) else 'line'} {int(k)}\r"
                       for k in draw.zipf(1.3, draw.integers(0, 30)) % 5000) for _ in range(300)]
    texts += [None, "", "\n\n", " \t\n", "É\né", "Line 1\n" * 500, "only one\n\nend\n", *["É"] * 8, *["é"] * 3, *["twice"] * 9]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "line 1\nrest", "x"), (4, "line 1\nother text of this id", "x"), (0, texts[0], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_lines string").repartition(4)
    counts = Counter(key for _, text, _ in rows for key in {line_key(line) for line in (text or "").split("\n")})
    expected = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not line_key(line) or counts[line_key(line)] < 10]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = line_runs.remove_frequent_lines(documents).select("doc_id", "n_lines", "n_dropped", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert line_runs.remove_frequent_lines(documents.limit(0)).count() == 0


def test_index_counts_over_batches_and_levels(spark):
    """Seven batches: lines below the limit in each batch are frequent in all; levels stay short."""
    index = line_runs.LineIndex(spark, min_documents=5, buckets=3)
    counts = Counter()
    for batch in range(7):
        lines = [bytes([k]) for k in range(40) for _ in range(1 + (k + batch) % 4 // 3 + 9 * (k == 39 and batch == 1))]
        counts.update(lines)
        index.add(spark.createDataFrame([(line,) for line in lines], "line binary"))
        assert all(len(level) < line_runs.RUNS_PER_LEVEL for level in index.levels)
    assert {bytes(row.line) for row in index.frequent().collect()} == {line for line, n in counts.items() if n >= 5}
    assert sum(map(len, index.levels)) == 3
    index.close()
