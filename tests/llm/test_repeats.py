"""Repeated passages, repeated phrases and whitened embeddings against brute force, on small tables made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from panelkit.llm.jobs import summarize_runs
from panelkit.llm.passages import remove_repeated_passages
from panelkit.llm.periodic import collapse_repeats, periodic_runs
from panelkit.llm.whitening import eigenvectors, whiten

SCHEMA = "doc_id long, text string, block long, n_words string, runs string, `a b` struct<`c d`: int>"


def docs(spark, texts):
    """Texts by id, with null columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, None, None) for i, t in texts], SCHEMA)


def split(text):
    return (text or "").encode().split()


def without_repeats(texts, width):
    """(n_words, n_removed, words left) of each text, by comparing all windows."""
    first = {}
    for i in sorted(texts):
        words = split(texts[i])
        for k in range(len(words) - width + 1):
            first.setdefault(tuple(words[k:k + width]), (i, k))
    result = {}
    for i, text in texts.items():
        words, gone = split(text), set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k:k + width])] != (i, k):
                gone.update(range(k, k + width))
        result[i] = len(words), len(gone), " ".join(w.decode() for k, w in enumerate(words) if k not in gone)
    return result


@pytest.mark.parametrize("width, block_bytes", [(20, 2 << 20), (20, 3000), (6, 3000), (1, 3000)])
def test_passages_stay_where_they_occur_first(spark, width, block_bytes):
    rng = random.Random(width)
    shared = [[f"s{rng.randrange(40)}é" for _ in range(rng.choice((width - 1, width, width + 1, 3 * width)))] for _ in range(6)]
    texts = {}
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(shared) if rng.random() < 0.6 else [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(3 * width))]
        texts[rng.randrange(10 ** 9) - 5] = rng.choice((" ", "\n", " \t ")).join(words)
    texts |= {-1: None, -2: "", -3: " \n ", -4: "over and over " * 60, 10 ** 10: "no break   here", 10 ** 10 + 1: "x" * 100_000}
    rows = remove_repeated_passages(docs(spark, texts.items()).repartition(4), width, block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in rows} == without_repeats(texts, width)
    assert [r.text for r in rows if r.doc_id == -1] == [None] and len(rows) == len(texts)


def test_passages_with_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = remove_repeated_passages(docs(spark, [(7, text), (7, text), (None, text), (8, None)])).collect()
    assert sorted((r.doc_id or 99, r.n_removed) for r in rows) == [(7, 0), (7, 30), (8, 0), (99, 30)]
    assert remove_repeated_passages(docs(spark, [])).count() == 0


def all_runs(words, repeats=4, shortest=6):
    """Runs by comparing words at every distance."""
    smallest = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(shortest, repeats * period):
                smallest.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted(((start, length, period) for (start, length), period in smallest.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng, n):
    """Words among which phrases of all lengths repeat, also within one another."""
    words = []
    while len(words) < n:
        if rng.random() < 0.4:
            phrase = [f"p{rng.randrange(5)}" for _ in range(rng.randrange(1, 9))]
            words += phrase * rng.randrange(1, 8) + phrase[:rng.randrange(len(phrase))]
        elif words and rng.random() < 0.3:
            start = rng.randrange(len(words))
            words += words[start:start + 40] * rng.randrange(1, 5)
        else:
            words.append(f"w{rng.randrange(rng.choice((2, 400)))}")
    return words[:n]


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        words = looping_words(rng, rng.randrange(1, 220))
        assert periodic_runs(words) == all_runs(words)


def test_texts_lose_all_but_one_copy_of_a_looping_phrase(spark):
    rng = random.Random(6)
    texts = {i: " ".join(looping_words(rng, rng.randrange(400))) for i in range(120)}
    texts |= {200: None, 201: "", 202: "ha " * 5, 203: "ha " * 6, 204: " \n ", 205: "a b c d " * 5000}
    rows = {r.doc_id: r for r in collapse_repeats(docs(spark, texts.items())).collect()}
    digests = {r.doc_id: r for r in summarize_runs(docs(spark, texts.items())).collect()}
    for i, text in texts.items():
        words = [w.decode() for w in split(text)]
        runs = all_runs(words) if i != 205 else [(0, 20_000, 4)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in rows[i].runs] == runs and (rows[i].text or "") == left and rows[i].n_words == len(words)
        start, length, period = max(runs, key=lambda r: (r[1], -r[0], -r[2])) if runs else (None,) * 3
        assert tuple(digests[i])[1:] == (
            len(runs), start, length, period, length * 1000 // period if runs else None,
            hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())
    assert rows[200].text is None and collapse_repeats(docs(spark, [])).count() == 0


@pytest.mark.parametrize("values", [[9, 8.5, 8, 7, *np.linspace(2, 1, 28)], [5, 5, 5, 5 - 1e-9, *[1] * 28], [5, 5 - 5e-12, 3, *[0] * 29], [0] * 32])
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(32, 32)))[0]
    matrix = (basis * np.array(values)) @ basis.T
    matrix = ((matrix + matrix.T) / 2).astype(np.longdouble)
    found, columns = eigenvectors(matrix)
    assert np.abs(matrix @ columns - columns * found).max() < 1e-16
    assert np.abs(columns.T @ columns - np.eye(32)).max() < 1e-17
    assert np.allclose(found.astype(float), values, atol=1e-14)


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0] * 5 + [float("-inf")], [1e300] * 6, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:40] + [vectors[0]] * 50)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, x int")).toPandas()
    x = np.floor(256 * np.array(vectors))
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, columns = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    expected = np.abs((x - mean) @ columns[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(390)) and list(table.columns) == [1, 2, 3, 4]
    assert np.allclose(np.abs(table.values[:300]), expected, atol=1e-10)
    assert (found.n == n).all() and (found.identity_error < 1e-12).all()
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    away = [[n * int(v) - int(s) for v, s in zip(row, distinct.sum(axis=0), strict=True)] for row in x]
    assert found.drop_duplicates("vec_id").deviation.tolist()[:300] == [sum(v * v for v in row) for row in away]


def test_embeddings_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert [(r.component, r.deviation, r.whitened) for r in whiten(same).where("vec_id = 1").collect()] == [(1, 0, None), (2, 0, None)]
    assert whiten(same.where("false")).count() == 0
