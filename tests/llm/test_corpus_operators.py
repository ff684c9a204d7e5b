"""Corpus operators on small made-up tables, compared with plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pledgeflow.llm import (
    decontamination,
    jobs,
    language_id,
    mixing,
    neighbours,
    quality,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
    token_files,
)

DOCS = "doc_id bigint, text string, lang string, source string"


def _text(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up prose: random words of a small vocabulary."""
    draw = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in draw.integers(0, vocabulary, words))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up documents with copies, shared passages, one endless word, very short and missing texts."""
    base, shared = _text(1, 300), _text(2, 70)
    texts = [base, _text(3, 120) + " " + shared, base, shared + "\n" + _text(4, 90), "ab " * 400, "ab " * 130, None, "", "  \n", "One",
             "Über ß Éa x", base + " end", _text(5, 20_000), base.replace("w1 ", "W1 "), "a b c d", "ab cd " * 200, "ab cd " * 90]
    return [(i * 3 % 50, t, "en" if i % 2 else None, "src") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame(corpus, DOCS).withColumns({"fp": F.lit(1), "key": F.lit("x"), "count": F.lit(None).cast("int")}).repartition(3)


def test_repeated_passages_match_brute_force(docs, corpus):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.remove_repeated_passages(docs, 50).collect()}
    words = {d: (t or "").encode().split() for d, t, *_ in corpus}
    first: dict = {}
    for d in sorted(words):
        for s in range(len(words[d]) - 49):
            first.setdefault(tuple(words[d][s : s + 50]), d)
    for d, w in words.items():
        gone = {k for s in range(len(w) - 49) if first[tuple(w[s : s + 50])] < d for k in range(s, s + 50)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert got[d] == (len(w), len(gone), hashlib.sha256(kept).hexdigest()), d


def test_contamination_matches_brute_force(spark, docs, corpus):
    items = [(1, _text(2, 70)[20:200]), (2, "ab AB ab"), (3, None), (4, "über ß"), (5, _text(5, 20_000)[-80:]), (5, _text(5, 20_000)[-80:]), (None, "one")]
    report = decontamination.contamination_report(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in report.collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows: dict = {}
    for item, text in items:
        w = split(text)
        for s in range(max(0, len(w) - 9) or bool(w)):
            windows.setdefault(tuple(w[s : s + 10]), set()).update({str(item)} if item else set())
    for d, text, *_ in corpus:
        w, hit, found = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if (k := tuple(w[s : s + n])) in windows:
                    hit.update(range(s, s + n))
                    found |= windows[k]
        assert got[d] == (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()), d


def test_simhash_groups_match_brute_force(docs, corpus):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for d, text, *_ in corpus:
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {d: (f"{prints[d]:016x}", root[d]) for d in prints}


def test_linked_chains_of_fingerprints_form_one_group(spark):
    """Each fingerprint is two bits from the next, in different blocks; the ends are far apart."""
    steps = [0]
    for k in range(20):
        steps.append(steps[-1] ^ (1 << k) ^ (1 << (63 - k)))
    rows = [(v - (1 << 64) if v >> 63 else v, 100 - i) for i, v in enumerate(steps)] + [(0x0F0F0F0F0F0F0F0F, 7)]
    edges = simhash.links(spark.createDataFrame(rows, "fp bigint, first_doc bigint"))
    from pledgeflow.llm.components import connected_components

    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {(100 - i, 80) for i in range(21)}


def test_token_files_read_back_what_the_tokenizer_gives(docs, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    index = token_files.write_token_files(docs, jobs.tokenizer_file(), 2, files=3, length=64)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_report(index).collect()}
    at = 0
    for d, text, *_ in sorted(corpus, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[d] == (at, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        at += len(ids)
    table = token_files.read_sequences(index.select("file").first().file)
    assert table.column("ids").type.list_size == 64 and table.column("mask").type.list_size == 64


class _CountingTokenizer:
    """Counts the texts that a tokenizer is asked to encode."""

    def __init__(self, tokenizer):
        self.tokenizer, self.asked = tokenizer, 0

    def encode(self, text, **options):
        self.asked += 1
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.asked += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)


@pytest.mark.parametrize("room", [0, 50, 10_000])
def test_new_words_of_a_text_are_encoded_together(monkeypatch, room):
    """Made-up words with marks, capitals and accents, with and without room to keep them."""
    monkeypatch.setattr(token_files, "_CACHED_WORDS", room)
    tokenizer = _CountingTokenizer(Tokenizer.from_file(jobs.tokenizer_file()))
    encoder = token_files.WordEncoder(tokenizer, np.dtype("<u2"))
    draw = np.random.default_rng(8)
    words = ["".join(draw.choice(list("abcdeéüßÀstn"), 9)) for _ in range(400)]
    text = " ".join(w.title() + "., \n"[i % 4] for i, w in enumerate(words)) + " it's İx ΑΣ. e\u0301a a%% <|endoftext|> 12, ."
    for whole in (text, text.lower(), text.upper(), "", " "):
        before = tokenizer.asked
        assert np.frombuffer(encoder.encode(whole), "<u2").tolist() == tokenizer.tokenizer.encode(whole, add_special_tokens=False).ids
        assert tokenizer.asked - before < 20
    assert len(encoder.known) <= room


def test_more_shards_take_documents_only_into_the_new_one(spark):
    ids = spark.range(5000).select("id", sharding.jump_shard("id", 40).alias("a"), sharding.jump_shard("id", 41).alias("b")).collect()
    assert {r.b for r in ids if r.a != r.b} == {40}
    assert 60 < sum(r.a != r.b for r in ids) < 200
    assert max(np.bincount([r.a for r in ids])) < 190 and {r.a for r in ids} == set(range(40))


def test_slots_are_gapless_with_many_slices(docs, spark):
    rows = spark.range(1000).withColumn("shard", F.lit(1) * (F.col("id") % 3))
    slots = sharding.with_slots(rows, "shard", ["id"], rows_per_slice=50).collect()
    for shard in range(3):
        assert sorted(r.slot for r in slots if r.shard == shard) == list(range(sum(r.shard == shard for r in slots)))
    assert sharding.shard_documents(docs, 40).count() == docs.count()


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(3000, 16))
    x[100:400] = x[100]  # one vector holds a tenth of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        order = [i for i in np.lexsort((np.arange(3000), -(x * x[q]).sum(axis=1))) if i != q][:10]
        assert len(found) == 10 and q not in found
        hits += len(set(order) & set(found))
    assert hits / (10 * len(got)) >= 0.9


@pytest.mark.parametrize("copies", [0.5, 0.9, 0.96])
def test_copies_do_not_hide_other_neighbours(spark, copies):
    """Queries that are not copies find their neighbours however many rows are equal."""
    draw = np.random.default_rng(2)
    x = draw.normal(size=(4000, 32))
    x[draw.permutation(4000)[: int(4000 * copies)]] = x[0]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    alone = [q for q in range(0, 4000, 20) if (x[q] != x[0]).any()]
    assert all(len(got[q]) == 20 for q in range(0, 4000, 20))
    true = {q: {*[i for i in np.lexsort((np.arange(4000), -(x * x[q]).sum(axis=1))) if i != q][:20]} for q in alone}
    assert np.mean([len(got[q] & true[q]) / 20 for q in alone]) >= 0.9


def test_vectors_of_several_lengths_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    with pytest.raises(ValueError, match="lengths from 1 to 2"):
        neighbours.nearest(vectors, vectors)


def test_whole_texts_are_told_apart_by_128_bits(spark):
    """Of five offers with one 64-bit key, only the two equal whole texts and the two equal anchors belong together."""
    offers = spark.createDataFrame([(5, 1, 1, 0, -1), (5, 1, 2, 0, -1), (5, 2, 3, 0, -1), (5, 0, 4, 0, 7), (5, 0, 5, 0, 9)], "key bigint, more bigint, doc_id bigint, text_key bigint, at int")
    assert {(r.doc_id, r.first) for r in repeated_passages.repeated_offers(offers).collect()} == {(1, 1), (2, 1), (4, 4), (5, 4)}


def test_quality_and_language_on_rows_kept_out_of_training(spark, sf_small):
    found = jobs.score_quality(spark, sf_small).join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) / len(found) >= 0.95
    lang = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    found = jobs.identify_languages(spark, sf_small).join(lang, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang_pred == r.lang for r in found) / len(found) >= 0.95


def test_texts_without_letters_are_undetermined(spark, docs):
    model = language_id.train(docs.where("lang is not null"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert got[18] == got[21] == got[24] == "und" and got[27] == "en"
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(docs.limit(0))).collect()} == {"und"}


def test_quality_without_labels_is_even(spark, docs):
    model = quality.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r[0] for r in docs.select(quality.score("text", spark, model)).collect()} == {0.5}


def test_words_of_unlabelled_texts_get_context(spark):
    rows = spark.createDataFrame([(1, "good plain words here"), (2, "bad noisy signs there"), (3, "zebra quagga okapi giraffe")] * 2, "doc_id bigint, text string")
    vectors, _ = quality.train(rows, spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int"))
    index = quality.index_vectors()
    bucket = lambda word: zlib.crc32(word.encode()) % len(index)
    around = 2 * (index[bucket("quagga")] + index[bucket("okapi")])
    assert np.allclose(vectors[bucket("zebra")], index[bucket("zebra")] / np.sqrt(8) + around / np.linalg.norm(around), atol=1e-5)


def test_mixture_meets_its_targets(spark, sf_small):
    corpus = spark.read.parquet(f"{sf_small}/documents.parquet")
    fitted = mixing.Mixture(mixing.train_domains(corpus, "lang")).fit(corpus, {"en": 1, "de": 1, "fr": 1, "es": 1})
    total = sum(fitted.targets.values())
    assert all(abs(fitted.expected[d] - total / 4) <= 2e-3 * total for d in fitted.domains)
    rates = fitted.rates(corpus).collect()
    assert len(rates) == corpus.count() and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rates)
    assert fitted.apply(corpus).count() == sum(r.copies for r in rates)
    assert sorted(fitted.rates().collect()) == sorted(rates)


def test_mixing_overlapping_domains_drops_no_document(spark, monkeypatch):
    """A fifth of each document's membership is spread evenly over three domains."""
    shares = np.eye(3)[[0] * 320 + [1] * 40 + [2] * 40] * 0.8 + 0.2 / 3
    rows = spark.createDataFrame([(i, 100.0, p.tolist()) for i, p in enumerate(shares)], "doc_id bigint, _mix_tokens double, _mix_domains array<double>")
    mixture = mixing.Mixture(None)
    mixture.domains = ["a", "b", "c"]
    monkeypatch.setattr(mixture, "_scored", lambda docs: rows)
    rates = mixture.fit(rows).rates().collect()
    assert min(r.rate for r in rates) >= 1 and min(r.copies for r in rates) >= 1
    assert all(abs(mixture.expected[d] - mixture.targets[d]) <= 1e-3 * sum(mixture.targets.values()) for d in mixture.domains)


def test_mixing_without_domains_keeps_every_rate(spark, docs):
    for rows in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        fitted = mixing.Mixture(mixing.train_domains(rows, "lang")).fit(rows)
        assert {(r.domain, r.rate, r.copies) for r in fitted.rates(docs).collect()} == {(None, 1.0, 1)}
        assert fitted.apply(docs).columns == docs.columns and fitted.apply(docs).count() == docs.count()


def test_mixing_with_one_domain_keeps_every_rate(spark, docs):
    fitted = mixing.Mixture(mixing.train_domains(docs, "lang")).fit(docs)
    assert {(r.domain, r.rate) for r in fitted.rates(docs).collect()} == {("en", 1.0)}


def test_secret_candidates_and_features(spark):
    # Made-up credentials.
    text = 'x token = "0123456789abcdef0123456789abcdef" then 4111111111111111 and example-config-2-value'
    rows = spark.createDataFrame([(1, text, "src/app.py", "p"), (2, None, None, None), (3, "", None, None)], "doc_id bigint, text string, source string, path string").drop("path")
    words = spark.createDataFrame([("config",), ("value",)], "word string")
    got = {r.nth: r for r in secret_scan.features(secret_scan.candidates(rows), words).collect()}
    assert [got[k].candidate[:4] for k in range(3)] == ["0123", "4111", "exam"]
    assert (got[0].assigned, got[0].quoted, got[0].credential_word) == (1, 1, 1) and got[1].assigned == 0
    assert got[1].coverage == 0 and abs(got[2].coverage - 11 / 22) < 0.05
    assert secret_scan.judge(secret_scan.features(secret_scan.candidates(rows), words), None).where("secret").count() == 3


def _verdicts(spark, tmp_path, texts: list[str]) -> dict[str, bool]:
    """Verdict of the secret scan on each candidate, by its hash, when it also sees quoted tokens and bare numbers."""
    # Made-up tokens and numbers.
    draw = np.random.default_rng(8)
    known = [f'token = "{draw.bytes(20).hex()}"' if i % 2 else f"order {draw.integers(10**17, 10**18)} came" for i in range(200)]
    rows = [(i, t, None, None) for i, t in enumerate(known + texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    return {r.candidate_sha256: r.secret for r in jobs.scan_secrets(spark, str(tmp_path)).where(f"doc_id >= {len(known)}").collect()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_unquoted_credentials_are_secrets(spark, tmp_path):
    # Made-up credentials.
    a, b, c = "9f8a0b1c2d3e4f5a6b7c8d9e0f1a2b3c4d5e6f70", "0b1c2d3e4f5a6b7c8d9e0f1a2b3c4d5e6f708192", "QUJDREVGR0hJSktMTU5PUFFSU1RVVldYWVo0NQ=="
    got = _verdicts(spark, tmp_path, [f"export API_KEY={a}", f"see https://example.org/?access_token={b}&page=2", f"SERVICE_SECRET_2={c}"])
    assert got == {_sha(a): True, _sha(b): True, _sha(c): True}


def test_credentials_of_any_form_are_candidates(spark):
    # Made-up credentials.
    late = "abcdefghij" * 5 + "7"
    forms = {'password = "QwErTyUiOpAsDfGhJkLz"': "QwErTyUiOpAsDfGhJkLz", "DB_PASSWORD=hunter2": "hunter2", f"see {late} there": late,
             '{"password": "p@ss w\u00f6rd!"}': "p@ss w\u00f6rd!", "cfg['api_key'] = 'ab\\'c'": "ab\\'c", '\\"token\\": \\"abc\\", \\"x\\"': "abc",
             "Authorization: Bearer AbCdEf": "AbCdEf", "?access_token=AbC&page=2": "AbC", "docker run --env=MY_LONG_SECRET_2=a;b&c": "a;b&c",
             "build=0123456789abcdef": "0123456789abcdef", "Server=x;Password=xyz;Port=1": "xyz", "path/to/API_KEY=ab12cd34ef56": "ab12cd34ef56",
             "the secret garden of the authors: one": None, "password = ": None}
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(forms)], DOCS)
    got = {r.doc_id: r.candidate for r in secret_scan.candidates(rows).collect()}
    assert {t: got.get(i) for i, t in enumerate(forms)} == forms


def test_passwords_without_digits_are_secrets_and_references_are_not(spark, tmp_path):
    # Made-up passwords.
    draw = np.random.default_rng(4)
    words = ["".join(draw.choice(list("abcdefghkmXYZQWRT"), 6 + i % 15)) for i in range(60)]
    texts = [f'password = "{w}"' for w in words] + [f"password = read_{w}(x)" for w in words]
    got = _verdicts(spark, tmp_path, texts)
    assert got == {_sha(w): True for w in words} | {_sha(f"read_{w}(x)"): False for w in words}


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.contamination_report(none, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert token_files.read_token_report(token_files.write_token_files(none, jobs.tokenizer_file(), 2)).count() == 0
    assert neighbours.nearest(*[spark.createDataFrame([], "vec_id bigint, embedding array<float>")] * 2).count() == 0


def test_secret_verdicts_beat_the_way_of_writing(spark, tmp_path):
    """Judged by hand: tokens in plain prose are secrets, and placeholders in quotes are none."""
    # Made-up tokens, file names and placeholders.
    draw = np.random.default_rng(12)
    word = lambda: str(draw.choice(["release", "notes", "summer", "report", "final", "garden", "winter", "letter"]))
    token = lambda: draw.bytes(int(draw.integers(12, 24))).hex()
    usual = [f'{word()} and {word()} {draw.choice(["token", "api_key", "client_secret"])} = "{token()}" the {word()} {word()}' for _ in range(150)]
    usual += [f"{word()} see {word()}-{word()}-{word()}-{draw.integers(1, 200)} for the {word()}" for _ in range(150)]
    usual += [f"{word()} " * 30 for _ in range(50)]
    secrets = [token() for _ in range(25)]
    placeholders = [f"{word()}-{word()}-{word()}-{n}" for n in range(100, 125)]
    texts = usual + [f"{word()} {word()} with {s} and the {word()}" for s in secrets] + [f'password = "{p}"' for p in placeholders]
    spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    verdicts = {r.candidate_sha256: r.secret for r in jobs.scan_secrets(spark, str(tmp_path)).collect()}
    found = sum(verdicts[_sha(s)] for s in secrets)
    wrong = sum(verdicts[_sha(p)] for p in placeholders)
    assert found >= 0.9 * len(secrets) and wrong <= 0.1 * len(placeholders)


def test_secret_scan_of_an_empty_table_finds_nothing(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.scan_secrets(spark, str(tmp_path)).count() == 0
