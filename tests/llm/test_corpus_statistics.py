"""Filter audit, language model and whitening on small made-up tables, compared with plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pledgeflow.llm import filter_audit, language_model, whitening

DOCS = "doc_id bigint, text string, lang string"


def _prose(seed: int, words: int, first: int = 0) -> str:
    """Made-up prose: random words of a small vocabulary that starts at ``first``."""
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(first, first + 200, words))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up documents: copies, repeated rows, junk, missing texts, languages and ids, one very long text."""
    texts = [_prose(1, 150), _prose(2, 99), "NOISE " * 120, _prose(1, 150), None, "", "  \n\t", "price $5 | offer", _prose(3, 40_000), " a b " * 60, _prose(1, 150)]
    rows = [(20 - i, text, ("en", "de", None)[i % 3]) for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, _prose(1, 150), "en"), (None, "A", "")]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame(corpus, DOCS).withColumns({"n": F.lit("x"), "part": F.lit(1), "row": F.lit(0), "word": F.lit(None).cast("int"), "good": F.lit(7)}).repartition(3)


def test_filter_audit_matches_filtering_in_every_order(spark, docs, corpus):
    marks = [(20, 1, 0), (20, 0, 1), (19, None, 1), (18, 0, None), (10, 1, 1), (None, 1, 1)]
    found = filter_audit.audit_filters(docs, spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in filter_audit.COUNTS) for r in found}
    smallest, items = {}, defaultdict(list)
    for i, text, _ in corpus:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, lang in corpus:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and i > smallest[text]}
        items[lang or ""].append((fails, any(m[0] == i and m[1] for m in marks if i), any(m[0] == i and m[2] for m in marks if i)))
    expected: dict = {}
    for part, rows in items.items():
        total: Counter = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[0][name]], [r for r in left if not r[0][name]]
                failing = [r for r in rows if r[0][name]]
                total[name] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(r[0].values()) == 1 for r in failing),
                                                        sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for key in [k for k in expected if k[0] == part]:
            expected[key] = (*expected[key], total[key[1][key[2] - 1]])
    assert len(found) == len(got) == 600 * len(items) and got == expected


def test_filter_audit_of_an_empty_table(spark, docs):
    assert filter_audit.audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


def test_likelihood_sums_over_all_paths_of_states():
    draw = np.random.default_rng(2)
    model = language_model.HiddenMarkovModel(draw.dirichlet([1] * 3), draw.dirichlet([1] * 3, 3), draw.dirichlet([1] * 5, 3).T)
    texts = [np.array(t) for t in ([0, 3, 3, 1, 4], [2, 2], [4], [1])]
    steps = language_model._Recursion(model, np.array([len(t) for t in texts]), texts)
    counts = np.zeros((9, 3))
    for text, got in zip(texts, steps.log_likelihoods()):
        paths = {}
        for path in product(range(3), repeat=len(text)):
            p = model.first[path[0]] * np.prod([model.move[a, b] for a, b in zip(path, path[1:])]) * np.prod([model.emit[s, k] for s, k in zip(text, path)])
            paths[path] = p
        assert np.isclose(got, np.log10(sum(paths.values())))
        for path, p in paths.items():
            share = p / sum(paths.values())
            counts[8, path[0]] += share
            for a, b in zip(path, path[1:]):
                counts[5 + a, b] += share
            for s, k in zip(text, path):
                counts[s, k] += share
    assert np.allclose(steps.expected_counts(), counts)


def test_a_thousand_short_texts_go_side_by_side_and_keep_their_counts():
    """Made-up texts whose every token is a billion times likelier in the other state."""
    texts = [np.arange(n % 50 + 1) % 2 for n in range(1000)]
    column = pa.array([t.astype("<u2").tobytes() for t in texts], pa.binary())
    groups = list(language_model._side_by_side([pa.RecordBatch.from_arrays([column], ["symbols"])], np.dtype("<u2")))
    assert len(groups) == 1 and sorted(groups[0][1]) == list(range(1000))
    _, order, lengths, ordered = groups[0]
    assert all((texts[i] == t).all() for i, t in zip(order, ordered))
    far = np.array([[1 - 1e-9, 1e-9], [1e-9, 1 - 1e-9]])
    single, double = (language_model._Recursion(language_model.HiddenMarkovModel(*(x.astype(kind) for x in (np.array([0.5, 0.5]), far, far))), lengths, ordered)
                      for kind in (np.float32, np.float64))
    assert np.allclose(single.expected_counts(), double.expected_counts(), rtol=1e-3)
    assert np.isclose(double.expected_counts()[:2].sum(), lengths.sum()) and np.allclose(single.log_likelihoods(), double.log_likelihoods(), rtol=1e-4)


def test_a_long_text_leaves_room_for_others_beside_it():
    """Made-up lengths: few tokens go into the steps that only the longest text takes, so all texts fit together."""
    column = pa.array([np.zeros(n, "<u2").tobytes() for n in [*[50] * 1000, 20_000]], pa.binary())
    assert len(list(language_model._side_by_side([pa.RecordBatch.from_arrays([column], ["symbols"])], np.dtype("<u2")))) == 1


def test_words_end_at_ascii_blanks_only():
    """Made-up texts with every ASCII character, other blanks and letters, and blanks at both ends."""
    texts = [*(f"{chr(i)}Ab{chr(i)}{chr(i)}C{chr(i)}" for i in range(128)), "\u00a0\u2003 \u0130\u00c4 x\x85y", " \n", "", None]
    got = language_model.tokens(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])).cast(pa.list_(pa.binary())).to_pylist()
    assert got == [[*(text or "").encode().lower().split(), b""] for text in texts]


def _score(docs, training="doc_id % 5 != 0"):
    return language_model.score_texts(docs, F.expr(training)).collect()


def test_word_counts_and_base_score_match_brute_force(docs, corpus):
    split = lambda text: [*(text or "").encode().lower().split(), b""]
    seen = Counter(w for i, text, _ in corpus if i is not None and i % 5 for w in split(text))
    expected = Counter()
    for i, text, _ in corpus:
        words = split(text)
        base = sum(np.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in words)
        expected[i, len(words), sum(w in seen for w in words), round(base, 5)] += 1
    got = _score(docs)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == expected
    assert {r.train_tokens for r in got} == {sum(seen.values())} and all(r.score < 0 for r in got)


def test_scores_do_not_depend_on_which_counts_are_listed(docs, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_SHARE", 0.005)
    found = []
    for share in (0.005, 0.004, 1e-9):
        monkeypatch.setattr(language_model, "LISTED_SHARE", share)
        found.append(sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.base_score, r.score) for r in _score(docs)))
    assert np.allclose(found[0], found[1], rtol=1e-4) and np.allclose(found[0], found[2], rtol=1e-4)


def test_states_learn_which_words_go_together(spark):
    """Two made-up languages without a common word: held-out texts must gain from their states."""
    rows = spark.createDataFrame([(i, _prose(i, 60, 1000 * (i % 2)), None) for i in range(600)], DOCS)
    held_out = [r for r in _score(rows) if not r.training]
    gain = [(r.score - r.base_score) / r.n_tokens for r in held_out]
    assert len(gain) == 120 and min(gain) > 0.8 * np.log10(2)


def test_states_are_trained_on_all_texts_whatever_their_order(spark, monkeypatch):
    """Made-up texts of five languages: every pass must read them all, so their order cannot matter."""
    texts = [(i, _prose(i, 40, 1000 * (i % 5)), None) for i in range(300)]
    read, one_pass = [], language_model._one_pass
    monkeypatch.setattr(language_model, "_one_pass", lambda encoded, model: read.append(encoded.count()) or one_pass(encoded, model))
    one, other = ({r.doc_id: r.score for r in _score(spark.createDataFrame(rows, DOCS))} for rows in (texts, texts[::-1]))
    assert read == [240] * len(read) and len(read) > 2
    assert one == pytest.approx(other, rel=1e-3)


def test_without_training_texts_every_word_is_unknown(docs):
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    got = _score(docs, "cast(null as boolean)")
    assert len(got) == docs.count() and {(r.n_known, r.train_tokens, r.base_score) for r in got} == {(0, 0, 0.0)}


def test_eigenvectors_of_close_and_equal_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(30, 30)))[0]
    for values in (np.linspace(9, 1, 30), np.array([5.0] * 4 + [5 - 1e-9] * 2 + [2.0] * 24), np.array([3.0, 1.0] + [0.0] * 28)):
        matrix = (turn * values) @ turn.T
        found, axes = whitening.principal_components((matrix + matrix.T) / 2, 8)
        assert np.allclose(found, [v for v in values[:8] if v > 0], atol=1e-12)
        assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12) and np.allclose(matrix @ axes, axes * found, atol=1e-12)
    assert np.allclose(whitening.principal_components(np.diag([1.0, 4.0, 4.0]), 3)[0], [4, 4, 1])


def test_whitening_matches_a_dense_eigensolver(spark):
    x = np.random.default_rng(4).normal(size=(300, 20)) * np.arange(1, 21)
    x[50:150] = x[7]  # a third of the rows are equal
    bad = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist()), (None, x[9].tolist())] + [(1000 + i, v) for i, v in enumerate(bad)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumns({"x": F.lit(1), "n": F.lit("n")}).repartition(4)
    got = whitening.whiten(vectors, k=6).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(64 * x).astype(int) + 1_000_000
    fit = np.unique(whole, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:6], axes[:, ::-1][:, :6]
    assert len(got) == 6 * 302 and set(got["n"]) == {len(fit)} and got["identity_error"].max() < 1e-9
    got = got[got["vec_id"].notna()].drop_duplicates(["vec_id", "component"])
    assert (got["deviation"].to_numpy().reshape(-1, 6) == ((len(fit) * whole - fit.sum(axis=0)) ** 2).sum(axis=1)[:, None]).all()
    white, plain = got["whitened"].to_numpy().reshape(-1, 6), (whole - fit.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.allclose(white, plain * np.sign((white * plain).sum(axis=0)), atol=1e-9)
    assert np.allclose(got["explained"][:6], values / centred.var(axis=0).sum())


def test_whitening_without_variance_or_with_mixed_lengths(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert whitening.whiten(table([])).count() == 0 and whitening.whiten(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert {r.component for r in whitening.whiten(table([(1, [1.0, 2.0]), (2, [2.0, 2.0])])).collect()} == {1}
    with pytest.raises(ValueError, match="lengths from 1 to 2"):
        whitening.whiten(table([(1, [1.0]), (2, [1.0, 2.0])]))
