"""Each training-data operator against a plain version over small tables that the tests build.

All texts, secrets and labels are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from advisor.llm import forest, matrices, mixture, repeats, secret_scan, shards, similar, sketch, toxicity, weights
from advisor.llm.tokens import encoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, rank string"


def _texts() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(60)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in (5, 50, 90)]
    texts = [None, "", "  \n ", "one", "ONE", "two words", base, base, *near, base.upper(), text(40) + " " + passage + "\n" + text(30),
             passage + " " + text(50), "a" * 700, "x \n  y  " * 60, text(9000), *[text(rng.randint(1, 200)) for _ in range(40)]]
    rows = [(i, t, "en", [None, "a", "b", "b", "é"][i % 5], None, i, "extra") for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, text(30), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_groups_equal_all_pairs(docs):
    def grams(text):
        w = (text or "").encode().lower().split()
        return frozenset(tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))) if w else frozenset()

    rows = [(r[0], grams(r[1])) for r in _texts() if r[0] is not None]
    group = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = similar.similar_groups(docs.filter("doc_id is not null"), block=3).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(g), group[i]) for i, g in rows)
    kept = similar.one_of_each_group(docs.filter("doc_id is not null")).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == sorted(set(group.values()))


def test_groups_do_not_depend_on_ids_that_are_null_or_shared(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(100)) for c in "abcd")
    rows = [(None, one), (3, one + " x"), (4, one + " y"), (None, two), (7, two + " x"), (4, three), (9, three + " x"),
            (None, four), (None, four + " x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r["doc_id"], r["component_id"]) for r in similar.similar_groups(docs).collect())
    assert got == Counter([(None, 3), (3, 3), (4, 3), (None, 7), (7, 7), (4, 4), (9, 4), (None, None), (None, None)])
    kept = similar.one_of_each_group(docs).collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in kept) == [("a", 3), ("b", 7), ("c", 4), ("d", None)]


@pytest.mark.parametrize("frequent", [1, 5, 1000])
def test_removed_repeats_equal_a_search_of_all_strings(docs, frequent):
    texts = [(r[0], (r[1] or "").encode()) for r in _texts()]
    seen = Counter(t[j:j + 200] for _, t in texts for j in range(len(t) - 199))
    want = Counter()
    for i, t in texts:
        keep = np.ones(len(t), bool)
        for j in range(len(t) - 199):
            if seen[t[j:j + 200]] > 1:
                keep[j:j + 200] = False
        want[i, int((~keep).sum()), bytes(np.frombuffer(t, np.uint8)[keep])] += 1
    got = repeats.remove_repeats(docs, frequent=frequent).collect()
    assert Counter((r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in got) == want


def test_anchors_of_a_very_long_text_are_where_they_say():
    text = np.random.default_rng(8).bytes((1 << 26) + 100_000)
    _, at, first, last, hashes = repeats.anchors([text], 200)
    assert (last - first + 1).sum() == len(text) - 199 and last[-1] == len(text) - 200
    for i in (0, len(at) // 2, -500, -1):
        gram = np.frombuffer(text[at[i]:at[i] + repeats.GRAM], np.uint8)
        assert repeats._gram_hashes(gram).view(np.int64)[0] == hashes[i] and first[i] <= at[i] <= first[i] + 136


def test_search_for_anchors_takes_bounded_memory():
    texts = [np.random.default_rng(i).bytes(4_000 if i else 4_000_000) for i in range(1001)]
    tracemalloc.start()
    text, at, first, last, _ = repeats.anchors(texts, 200)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.bincount(text, last - first + 1).tolist() == [len(t) - 199 for t in texts]
    assert most < 120e6  # 8 MB at once would take some 450 MB


def test_a_common_string_is_sent_twice_at_most():
    notice = random.Random(7).randbytes(400)
    pieces = [bytes([i % 256, i // 256]) + notice for i in range(5000)]
    hashes, keys, starts, known = repeats.counted_strings(np.arange(5000), np.zeros(5000, np.int64), pieces, 200)
    assert max(Counter(hashes.tolist()).values()) == 2 and len(hashes) < 5000 + 2 * 5000 / 16 + 2 * 201
    assert sorted(known[0].tolist()) == list(range(5000)) and set(known[2].tolist()) == {402}


@pytest.mark.parametrize("shares", [None, {"a": 3.0, "b": 1.0}])
def test_mixture_packing_holds_every_id_once(docs, shares):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary_path())
    rows = mixture.pack_mixture(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), 256, shares).collect()
    filled, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for spans in filled.values():
        ends = [0, *[a + n for a, n in sorted(spans)]]
        assert ends[:-1] == [a for a, _ in sorted(spans)] and ends[-1] <= 256
    assert sorted(filled) == list(range(len(filled)))
    for i, text in {r[0]: r[1] for r in _texts() if r[0] is not None}.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(pieces[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["ids_crc32"] == zlib.crc32(ids[at:at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids) == pieces[i][0]["doc_tokens"]


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>  y\n", "<|endoftext| >", "<|ENDOFTEXT|>", ""])
def test_added_tokens_in_a_text_have_their_own_id(text):
    from tokenizers import Tokenizer
    enc = encoder(vocabulary_path())
    want = Tokenizer.from_file(vocabulary_path()).encode(text, add_special_tokens=False).ids
    assert enc.array(enc.ids(text)).tolist() == want


def test_every_full_sequence_has_the_target_shares():
    phase = mixture.mixing_phases([7000, 2000, 1000], None, 100)[0]
    for at in range(phase.sequences):
        took = [sum(min(b, phase.due(at + 1, q + 1) - phase.due(at + 1, q)) for b in [10**9]) - (phase.due(at, q + 1) - phase.due(at, q)) for q in range(3)]
        assert sum(took) == 100 and all(abs(n - want) <= 1 for n, want in zip(took, (70, 20, 10)))


def test_matrices_give_back_all_documents(docs):
    enc, got = encoder(vocabulary_path()), defaultdict(dict)
    for m in matrices.pack_matrices(docs.filter("doc_id is not null"), 128, matrix_rows=8, buffer_tokens=5000).collect():
        ids, positions = enc.array(m["input_ids"]), np.frombuffer(m["position_ids"], "<u2")
        assert len(ids) == m["n_rows"] * m["row_length"] == m["cu_seqlens"][-1]
        for a, b, doc, start in zip(m["cu_seqlens"], m["cu_seqlens"][1:], m["doc_ids"], m["doc_starts"]):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 128 == (b - 1) // 128
            if doc >= 0:
                got[doc][start] = ids[a:b].tobytes()
    for i, text in {r[0]: r[1] for r in _texts() if r[0] is not None}.items():
        assert b"".join(v for _, v in sorted(got[i].items())) == enc.ids(text or "", 1)


def test_best_fit_uses_the_fullest_row():
    assert best([6, 5, 4, 3, 2]) == [[0, 2], [1, 3, 4]]
    lengths = [random.Random(i).randint(1, 100) for i in range(500)]
    assert len(best(lengths, 100)) <= 1.05 * sum(lengths) / 100 + 1


def best(lengths, row=10):
    rows = matrices.best_fit_decreasing(lengths, row)
    assert sorted(i for r in rows for i in r) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in r) <= row for r in rows)
    return rows


def test_nearest_vectors_are_mostly_the_true_ones(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((6000, 16)).astype(np.float32)
    odd = [(6001, None), (6002, [0.0] * 16), (6003, [float("nan")] + [1.0] * 15), (6004, [None] + [1.0] * 15), (6005, [1.0])]
    rows = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(x)], *odd], "vec_id long, embedding array<float>")
    got = forest.nearest(rows, rows.filter("vec_id % 100 = 0"), k=20, least=1000).collect()
    found = defaultdict(dict)
    for r in got:
        found[r["query_id"]][r["vec_id"]] = r["score"]
    hits = 0
    for q in range(0, 6000, 100):
        score = x.astype(float) @ x[q].astype(float)
        score[q] = -np.inf
        assert len(found[q]) == 20 and all(abs(score[i] - s) < 1e-9 for i, s in found[q].items())
        hits += len(set(np.argsort(-score)[:20]) & set(found[q]))
    assert hits >= 0.9 * 20 * 60


def test_small_tables_are_searched_by_the_forest_too(spark):
    def recall(n, **settings):
        x = np.random.default_rng(n).standard_normal((n, 16))
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        score = x[:40] @ x.T
        score[np.arange(min(n, 40)), np.arange(min(n, 40))] = -np.inf
        true = {(q, int(i)) for q, s in enumerate(score) for i in np.argsort(-s)[:min(20, n - 1)]}
        got = forest.nearest(rows, rows.filter("vec_id < 40"), **settings).collect()
        return len(true & {(r["query_id"], r["vec_id"]) for r in got}) / len(true)

    assert recall(2) == recall(15) == 1 and recall(1500) >= 0.95
    assert recall(1500, trees=8, least=1500, share=0.1) < 1  # few trees miss some, so they are in use


def test_toxicity_is_learnt(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(800)]
    rows = []
    for i in range(900):
        text, bad = rng.choices(words, k=rng.randint(5, 80)), i % 4 == 0
        for _ in range(3 * bad):
            text.insert(rng.randrange(len(text)), rng.choice(["zubwug", "zubkrag", "Vexxo!"]))
        rows.append((i, " ".join(text), int(bad)))
    table = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", None)], "doc_id long, text string, toxic int")
    seen = table.filter(~toxicity.is_held_out())
    model = toxicity.fit_toxicity(seen.drop("toxic"), seen.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model)
    assert scored.filter("toxicity is null or toxicity < 0 or toxicity > 1").isEmpty()
    held = scored.filter(toxicity.is_held_out() & F.col("toxic").isNotNull()).collect()
    assert sum((r["toxicity"] >= 0.7) == (r["toxic"] == 1) for r in held) >= 0.95 * len(held)


@pytest.mark.parametrize("bits", [8, 24])
def test_no_labelled_document_is_lost_to_the_bitmap(spark, bits):
    docs = spark.range(5000).select(F.col("id").cast("int").alias("doc_id"), F.lit("x").alias("text"))
    left = toxicity.likely_among(docs, spark.range(0, 9000, 30), bits)
    assert left.columns == docs.columns
    got = {r["doc_id"] for r in left.collect()}
    assert got >= set(range(0, 5000, 30)) and len(got) < (5000 if bits == 8 else 200)


def test_fingerprints_alone_tell_how_alike_versions_are(spark):
    line = lambda i: f"paragraph {i} with some words"
    cases = [(0, 0), (1, 0), (5, 5), (12, 3), (30, 28), (200, 100), (300, 0), (3000, 2990), (3000, 1000)]
    rows = [("\n".join(map(line, range(a))), "\n".join(map(line, range(a - b, 2 * a - b))), b / (2 * a - b) if a else 1.0) for a, b in cases]
    rows += [("\n".join(map(line, range(2000))), line(7), 1 / 2000), (None, "", 1.0), (None, "a\na\n", 0.0), ("a\nb\na", "b\na", 1.0)]
    frame = spark.createDataFrame(rows, "a string, b string, near double").repartition(8)
    texts = frame.select("near", *[sketch.fingerprint(sketch.sketch(sketch.digests(F.col(c)))).alias(c) for c in "ab"]).cache()
    for r in texts.select("near", sketch.likeness(*[sketch.read_fingerprint(F.col(c)) for c in "ab"]).alias("got"), "a", "b").collect():
        assert r["got"] == pytest.approx(r["near"]) and (r["a"] == r["b"]) == (r["near"] == 1)


def test_tables_that_cannot_be_undone_list_their_digests(spark, monkeypatch):
    monkeypatch.setattr(sketch, "LOAD", 200)  # far more than the cells can tell apart
    rows = spark.createDataFrame([("\n".join(map(str, range(150))), "\n".join(map(str, range(50, 170))))], "a string, b string")
    a, b = (sketch.sketch(sketch.digests(F.col(c))) for c in "ab")
    listed, near = rows.select(F.size(a[0]["listed"]), sketch.likeness(a, b)).first()
    assert listed == 150 and near == pytest.approx(100 / 170)


@pytest.mark.parametrize("block_rows", [1, 7, 100, 5000])
def test_next_rows_wrap_around(docs, spark, block_rows):
    rows = spark.createDataFrame([(i * i, str(i)) for i in range(2000)], "doc_id long, text string")
    got = {r["text"]: r["next_text"] for r in sketch.with_next(rows, "doc_id", ["text"], block_rows).collect()}
    assert got == {str(i): str((i - 1) % 2000) for i in range(2000)}


def test_next_rows_of_repeated_and_null_ids(spark):
    ids = [None, None, *[5] * 300, *range(100), *range(90, 110)]
    rows = spark.createDataFrame([(i, str(n)) for n, i in enumerate(ids)], "doc_id long, text string")
    got = {r["text"]: r["next_text"] for r in sketch.with_next(rows, "doc_id", ["text"], block_rows=10).collect()}
    at, chain = "0", []
    for _ in ids:
        chain.append(ids[int(at)])
        at = got[at]
    assert at == "0" and len(got) == len(ids) == len(set(got.values()))
    known = [i for i in chain if i is not None]
    assert known == sorted(known, reverse=True)


def test_secrets_are_found_where_they_are(spark):
    texts = ["é password = 'hunter2hunter2' and token: short, Secret=abcdefgh", "AKIA" + "Z9" * 8 + " AKIASHORT", "0123456789abcdef" * 2 + "\n",
             None, "", "password: token: abcdefgh12", "key x8Kq2Lz9Pw4Vt7Rm1Nc5Jd3 end", "averyveryverylongwordwithoutanydigits 12345678901234567890123"]
    want = []
    for text in texts:
        spans = []
        for rank, (kind, pattern, group, least) in enumerate([
                ("assign", r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
                ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]):
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        want.append(",".join(s for *_, s in sorted(spans)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = secret_scan.find_secrets(rows).orderBy("doc_id").select(secret_scan.listed(F.col("secrets"))).collect()
    assert [re.sub(r",?entropy:[0-9:]+", "", r[0]) for r in got] == want
    assert [i for i, r in enumerate(got) if "entropy" in r[0]] == [6]
    clean = secret_scan.redact_secrets(rows).orderBy("doc_id").collect()
    assert clean[0]["text"] == "é [secret]' and token: short, [secret]" and clean[3]["text"] is None and clean[7]["text"] == texts[7]


def test_long_texts_full_of_secrets(spark):
    # All passwords and keys are made up here and open nothing.
    rng = random.Random(9)
    parts = ["é 𝒳 docs/how-to-write-tests", "password=abcdefgh1", "token: x8Kq2Lz9Pw4Vt7Rm1Nc5Jd3", "x8Kq2Lz9Pw4Vt7Rm1Nc5Jd3",
             "AKIA" + "Z9" * 8, "secret = 0123456789abcdef0123456789abcdef", "words " * 300]
    texts = [" ".join(rng.choices(parts, k=n)) for n in (1, 255, 256, 257, 1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs).orderBy("doc_id").collect()
    clean = secret_scan.redact_secrets(docs, block=64).orderBy("doc_id").collect()
    for text, r, c in zip(texts, found, clean):
        base = [(m.start(), 0, m.end()) for m in re.finditer(r"(?:password|token|secret) ?[:=] ?[A-Za-z0-9]{8,}", text)]
        base += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]{12,}", text)]
        base += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]{32,}", text)]
        keys = [(m.start(), 3, m.end()) for m in re.finditer(r"(?<!token: )x8Kq2Lz9Pw4Vt7Rm1Nc5Jd3", text)]
        assert [(x["start"], x["rank"], x["end"]) for x in r["secrets"]] == sorted(base + keys)
        want, at = "", 0
        for start, _, end in sorted(base + keys):
            want, at = want + (text[at:start] + "[secret]" if start >= at else ""), max(at, end)
        assert c["text"] == want + text[at:]


def test_random_keys_of_every_class_are_found(spark):
    # All keys are drawn here and open nothing.
    rng, lower, upper = random.Random(6), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    classes = {"hex": "0123456789abcdef", "lower": lower + "0123456789", "upper": upper + "234567", "mixed": lower + upper + "0123456789"}
    rows = [(kind, f"see {lead}{''.join(rng.choices(chars, k=n))} there") for kind, chars in classes.items()
            for n in (20, 24, 31) for lead in ("", "id=") for _ in range(100)]
    clean = ["guides/2024/how-to-write-good-tests", "averyveryverylongwordwithoutanydigits", "order 12345678901234567890123",
             "page-v2-12345678901234567890", "aaaaaaaaaaaaaaaaaaaaaaaa1", "chapter_12/section_3/figure_4", "=" * 40 + "1a"]
    table = spark.createDataFrame([*rows, *[("clean", t) for t in clean]], "kind string, text string")
    found = Counter(r["kind"] for r in secret_scan.find_secrets(table).filter(F.size("secrets") > 0).collect())
    assert all(found[kind] >= 0.93 * 600 for kind in classes) and not found["clean"], found


def test_shards_are_even_and_stable(docs):
    plan = shards.shuffled_shards(docs, 7).collect()
    by_shard = defaultdict(list)
    for r in plan:
        by_shard[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert sorted(map(str, shards.shuffled_shards(docs.repartition(5), 7).collect())) == sorted(map(str, plan))


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(1, 300)), rng.choice("aaaaaabbc")) for i in range(1500)]
    mixed = weights.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), group_rows=200).collect()
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    assert weights.capped_targets([100, 100, 100], [5, 2, 1], 1.5, 2.0) == pytest.approx([200, 500 / 3, 250 / 3])


def test_empty_tables_and_odd_rows(docs, none, spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert similar.similar_groups(none).isEmpty() and repeats.remove_repeats(none).isEmpty()
    assert mixture.pack_mixture(none).isEmpty() and matrices.pack_matrices(none).isEmpty()
    assert forest.nearest(vectors, vectors).isEmpty() and shards.shuffled_shards(none).isEmpty()
    assert weights.mix_sources(none).isEmpty() and secret_scan.find_secrets(none).isEmpty()
    assert sketch.with_next(none, "doc_id", ["text"]).isEmpty()
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(none, labels)).count() == docs.count()
    assert weights.mixed_documents(docs).columns == docs.columns
    assert similar.similar_groups(docs).count() == matrices_rows(docs) == docs.count()


def matrices_rows(docs):
    """Number of documents that the matrices hold, counted by their first pieces."""
    starts = matrices.pack_matrices(docs).select(F.explode("doc_starts").alias("s"))
    return starts.filter("s = 0").count()


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    docs = spark.range(24_000).selectExpr("id AS doc_id", "concat(IF(id % 5 = 0, 'zubwug ', 'lamp '), id % 50) AS text")
    rows, fit = [], toxicity.fit_logistic

    def counted(seen):
        rows.append(seen.count())
        return fit(seen)

    monkeypatch.setattr(toxicity, "fit_logistic", counted)
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"))
    assert rows == [24_000]
    wrong = toxicity.score_toxicity(docs, model).filter("(toxicity >= 0.7) != (doc_id % 5 = 0)")
    assert wrong.isEmpty()


def test_texts_of_a_class_never_learnt_score_alike(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}) == 1


def test_packing_word_runs_takes_few_times_their_size():
    import tracemalloc
    rng = np.random.default_rng(1)
    tracemalloc.start()
    try:
        sets = [np.unique(rng.integers(0, 2**64, 400, dtype=np.uint64)) for _ in range(2000)]
        size = sum(x.nbytes for x in sets)
        similar._pack_batch(1, [(i, i) for i in range(len(sets))], sets, 9)
        assert tracemalloc.get_traced_memory()[1] < 7.5 * size
    finally:
        tracemalloc.stop()
