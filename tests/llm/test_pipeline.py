"""The corpus pipeline on small made-up data folders."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, weight double, fp string"


def _prose(seed: int, words: int) -> str:
    """Made-up prose: random words of a small vocabulary."""
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 400, words))


def _folder(spark, path, docs: list[tuple], items: list[tuple], labels: list[tuple]) -> str:
    tables = {"documents": (docs, DOCS), "benchmark": (items, "item_id bigint, text string"),
              "labels": (labels, "doc_id bigint, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def _document(doc_id: int | None, text: str | None, lang: str | None = "en") -> tuple:
    return doc_id, text, lang, None, None, None, None


def _after(spark, folder: str, stage: str) -> list[int]:
    """Ids that are left after a stage and all those before it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, apply in corpus_pipeline.STAGES:
        docs = apply(spark, docs, folder)
        assert docs.columns == columns, name
        if name == stage:
            break
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_copies_and_benchmark_passages_go_and_the_rest_stays(spark, tmp_path):
    item = _prose(50, 40)
    docs = [_document(1, _prose(1, 200)), _document(2, _prose(2, 200), "de"), _document(3, _prose(1, 200)),
            _document(4, _prose(4, 100) + " " + item + " " + _prose(5, 100)), _document(5, _prose(6, 5000)), _document(6, "one two three", None)]
    folder = _folder(spark, tmp_path, docs, [(1, item), (2, None)], [])
    assert _after(spark, folder, "quality") == [1, 2, 3, 4, 5, 6]
    assert _after(spark, folder, "near_duplicates") == [1, 2, 4, 5, 6]
    assert _after(spark, folder, "decontamination") == [1, 2, 5, 6]
    assert set(_after(spark, folder, "mixing")) == {1, 2, 5, 6}
    written = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in written.collect()} == {1, 2, 5, 6}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (_prose(seed, 200) for seed in range(4))
    docs = [_document(7, a), _document(7, a), _document(3, b), _document(5, b), _document(5, c), _document(None, d), _document(None, d), _document(None, a)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(docs, DOCS), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, d), (3, b), (5, c), (7, a)]


def test_rejected_documents_go(spark, tmp_path):
    """Good texts are prose, bad ones repeat a few signs; labels exist for most of them."""
    docs = [_document(i, _prose(i, 120) if i % 2 else "$$$ ### " * (40 + i)) for i in range(80)]
    folder = _folder(spark, tmp_path, docs, [], [(i, i % 2, 0) for i in range(70)])
    assert _after(spark, folder, "quality") == list(range(1, 80, 2))


@pytest.mark.parametrize("docs", [[], [_document(None, None, None)] * 3, [_document(1, None, None), _document(2, "", "en"), _document(2, "", "en")]],
                         ids=["empty", "null", "blank"])
def test_tables_without_content(spark, tmp_path, docs):
    """Blank texts are near duplicates of each other, with or without an id, so one row stays."""
    folder = _folder(spark, tmp_path, docs, [], [])
    kept = [d[0] for d in docs[:1]]
    written = corpus_pipeline.run(spark, folder)
    assert [(r.doc_id, r.n_tokens) for r in written.collect()] == [(d, 1) for d in kept]
