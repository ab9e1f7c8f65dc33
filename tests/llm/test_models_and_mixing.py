"""The language model, quality classifier, source mixing, chat format and
vector searches on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignkit.llm import chat_format, language_model, quality, queries, source_mixing, vector_graph, vector_topk


def test_forward_recursion_equals_sum_over_paths():
    rng = np.random.default_rng(1)
    shares = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    model = language_model.HiddenMarkov(shares(3), shares(3, 3), shares(3, 5).T)
    texts = [rng.integers(0, 5, n).astype(np.uint16) for n in (1, 4, 6, 2)]
    for text, got in zip(texts, language_model.log_likelihoods(texts, model)):
        paths = itertools.product(range(3), repeat=len(text))
        total = sum(model.start[p[0]] * math.prod(model.move[a, b] for a, b in zip(p, p[1:])) *
                    math.prod(model.emit[s, a] for s, a in zip(text, p)) for p in paths)
        assert got == pytest.approx(math.log10(total))


def test_expected_counts_equal_sums_over_paths():
    rng = np.random.default_rng(2)
    shares = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    model = language_model.HiddenMarkov(shares(3), shares(3, 3), shares(3, 5).T)
    texts = [rng.integers(0, 5, n).astype(np.uint16) for n in (2, 1, 5, 5, 3)]
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text in texts:
        paths = list(itertools.product(range(3), repeat=len(text)))
        chances = np.array([model.start[p[0]] * math.prod(model.move[a, b] for a, b in zip(p, p[1:])) *
                            math.prod(model.emit[s, a] for s, a in zip(text, p)) for p in paths])
        for path, share in zip(paths, chances / chances.sum()):
            start[path[0]] += share
            for a, b in zip(path, path[1:]):
                move[a, b] += share
            for symbol, state in zip(text, path):
                emit[symbol, state] += share
    for got, want in zip(language_model.expected_counts(texts, model), (start, move, emit)):
        assert got == pytest.approx(want)


def test_texts_are_encoded_alike_in_blocks_of_any_size(monkeypatch):
    texts = [None, "", "  The cat\tsat \n", "on the\x0bmat " * 30, "x" * 500 + " the", "\u00c9t\u00e9 THE", "the "]
    words = [language_model.END, b"the", b"cat"]
    vocabulary = language_model.Vocabulary({w: i for i, w in enumerate(words)}, np.array([9, 5, 2]), 16, 3,
                                           np.ones(language_model.SYMBOLS + language_model.ENDINGS), np.ones(1))
    whole = vocabulary.encode(texts).to_pylist()
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 7)
    assert vocabulary.encode([]).to_pylist() == []
    for text, a, b in zip(texts, whole, vocabulary.encode(texts).to_pylist(), strict=True):
        tokens = [*(text or "").encode().lower().split(), b""]
        for row in (a, b):
            others = Counter()
            for other in row["others"]:
                others[other["word"]] += other["times"]
            assert others == Counter(t for t in tokens if t not in words)
            assert row["n_tokens"] == len(tokens) == len(row["symbols"]) / 2 and row["n_seen"] == sum(t in words for t in tokens)
            assert row["log_seen"] == pytest.approx(sum(math.log10({b"": 10, b"the": 6, b"cat": 3}.get(t, 1)) for t in tokens))
        assert a["symbols"] == b["symbols"]


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(1)
    lexicons = [[f"{c}{i}" for i in range(50)] for c in "abc"]
    texts = [" ".join(rng.choices(lexicons[i % 3], k=60)) for i in range(240)] + [None, "", "Never-Seen", "x " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("clash"))
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in (t or "").lower().split() + [""])
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").lower().split() + [""]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in rows if r.held_out and r.doc_id < 240]
    assert np.mean([r.score - r.base_score for r in held_out]) > 0.3 * 60
    assert language_model.score_texts(docs.limit(0), F.lit(False)).collect() == []


def test_states_are_learned_from_long_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices([f"{'abc'[i % 3]}{n}" for n in range(50)], k=2500)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = language_model.score_texts(docs, F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert len(held_out) == 8 and min(r.score - r.base_score for r in held_out) > 0.3 * 2500


def test_quality_is_learned_without_bad_examples(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], k=rng.randint(20, 90))) + "." for _ in range(300)]
    bad = [" ".join([rng.choice("abc") * 4 + "!!"] * 50).upper() for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + bad + [None, ""])), "doc_id long, text string")
    model = quality.train_quality(docs, docs.where("doc_id < 150"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_column("text", model).alias("s")).collect()}
    assert 0.6 < model.prior < 0.95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 362
    assert np.mean([scores[i] >= quality.THRESHOLD for i in range(150, 300)]) > 0.97
    assert np.mean([scores[i] < quality.THRESHOLD for i in range(300, 360)]) > 0.97
    nothing_known = quality.train_quality(docs, docs.limit(0))
    assert docs.where(quality.quality_column("text", nothing_known) < 0.5).isEmpty()


def test_a_small_share_of_good_texts_is_estimated(spark):
    rng = random.Random(5)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    good = lambda: " ".join(rng.choices(words, k=rng.randint(20, 90))) + "."
    bad = lambda: " ".join([rng.choice("abc") * 4 + "!!"] * rng.randint(20, 90)).upper()
    texts = [good() for _ in range(100)] + [bad() for _ in range(9900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("features", F.lit("clash"))
    model = quality.train_quality(docs, docs.where("doc_id < 60"), sample_rows=3000)
    assert 0.005 < model.prior < 0.015


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000), ("c", None, 0)],
                                   "domain string, lang string, tokens long")
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    budgets = lambda total: {(r.domain, r.lang): r.budget for r in source_mixing.leaf_budgets(
        leaves, ["domain", "lang"], weights, total, max_epochs=1).collect()}
    assert budgets(400) == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", "y"): 100, ("c", None): 0}
    assert budgets(2600) == {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 795, ("b", "y"): 795, ("c", None): 0}
    assert sum(budgets(10_000).values()) == 3010


def test_mixture_meets_its_weights_with_whole_documents(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 9), rng.choice(["hot"] * 8 + ["rare", None]), "clash") for i in range(3000)] + [(3000, None, "hot", ""), (3001, "", "x", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, plan string")
    mix = lambda seed: source_mixing.mix_sources(docs, ["source"], {("hot",): 0.5, ("rare",): 0.3, ("",): 0.2}, 5000, max_epochs=2, seed=seed)
    taken = mix(0).collect()
    tokens, size = Counter(), Counter()
    for r in rows:
        size[r[2]] += len((r[1] or "").split())
    for r in taken:
        tokens[r.source] += r.epochs * len((r.text or "").split())
    want = {"rare": min(1500, 2 * size["rare"]), None: min(1000, 2 * size[None])}
    assert all(abs(tokens[s] - n) <= 9 for s, n in want.items()) and abs(sum(tokens.values()) - 5000) <= 27
    assert len({r.doc_id for r in taken}) == len(taken) and taken[0].asDict().keys() == {"doc_id", "text", "source", "plan", "epochs"}
    assert {r.doc_id for r in mix(1).collect()} != {r.doc_id for r in taken}
    assert source_mixing.mix_sources(docs.limit(0), ["source"], {}).collect() == []


def test_taken_documents_are_a_prefix_of_the_seeded_order(spark):
    rng = random.Random(11)
    rows = [(i, "w " * rng.choice([0, 1, 3, 40]), "abc"[min(i % 5, 2)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.doc_id: r.epochs for r in source_mixing.mix_sources(docs, ["source"], {("a",): 0.6, ("b",): 0.3, ("c",): 0.1}, 9000, max_epochs=3, seed=5).collect()}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    leaves = spark.createDataFrame(list(sizes.items()), "source string, tokens long")
    for leaf in source_mixing.leaf_budgets(leaves, ["source"], {("a",): 0.6, ("b",): 0.3, ("c",): 0.1}, 9000, max_epochs=3).collect():
        whole, rest = divmod(leaf.budget, leaf.tokens)
        order = F.xxhash64(F.lit(5), F.lit(whole).cast("long"), "doc_id")
        left = rest
        for r in docs.where(F.col("source") == leaf.source).orderBy(order).collect():
            size = len(r.text.split())
            extra = rest > 0 and size / 2 <= left
            left = left - size if extra else -math.inf
            assert taken.get(r.doc_id, 0) == whole + extra


def test_web_texts_in_unlisted_languages_are_kept(spark):
    langs = ["en", "de", "fr", "es", "it", None]
    docs = spark.createDataFrame([(i, "w " * 10, "src0" if i < 600 else "src1", langs[i % 6]) for i in range(1200)],
                                 "doc_id long, text string, source string, lang string")
    taken = source_mixing.mix_sources(queries.with_domain(docs), queries.SOURCE_LEVELS, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS)
    tokens = Counter()
    for r in taken.where("domain = 'web'").collect():
        tokens[r.lang] += 10 * r.epochs
    web = 0.4 * 12_000
    assert tokens["it"] == tokens[None] and abs(tokens["it"] + tokens[None] - 0.05 * sum(tokens.values())) <= 0.02 * web
    assert tokens["en"] > tokens["de"] > tokens["fr"] == tokens["es"] and abs(sum(tokens.values()) - web) <= 60


def test_conversations_are_read_back_unchanged(spark):
    # Made-up turns with control strings, escapes, merged roles and odd values.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\s> </s\> </s\\> <s"), ("assistant", "> second</t>"), (None, None),
             ("a b\nc", "\n\n"), ("assistant", ""), ("user", "x" * 50_000)]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, "user", "hi"), (2, 0, "user", "hi"), (None, None, "user", "?")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(table).withColumn("whole", chat_format.formatted_text(F.col("segments")))
    back = {r.conv_id: r for r in formatted.select("conv_id", "whole", chat_format.read_turns(F.col("whole")).alias("turns"),
                                                  chat_format.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in back[1].turns] == [(r or "", t or "") for r, t in turns]
    assert back[1].loss == "".join(t for r, t in turns if r == "assistant") and back[1].whole.count("<s>assistant") == 2
    assert len(back[2].turns) == 2 and len(back[None].turns) == 1
    digest = next(r for r in chat_format.digest_conversations(formatted.drop("whole")).collect() if r.conv_id == 1)
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digest.turns_sha256 == sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)) and digest.n_turns == len(turns)
    assert (digest.loss_sha256, digest.loss_chars, digest.formatted_chars) == (sha256(back[1].loss), len(back[1].loss), len(back[1].whole))
    assert chat_format.digest_conversations(chat_format.format_conversations(table.limit(0))).collect() == []


def vector_table(spark, n=700, size=8):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-20, 20, (n, size)) / 16
    vectors[n // 2:n // 2 + 200] = vectors[3]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(n, None), (n + 1, [float("nan")] * size), (n + 2, [0.0] * size), (None, [1.0] * size)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>"), np.vstack([vectors, np.full((2, size), np.nan), np.zeros(size)])


def test_exact_search_equals_brute_force(spark):
    table, vectors = vector_table(spark)
    rows = vector_topk.exact_top_k(table, F.col("vec_id") % 50 == 3, k=5).collect()
    whole = np.floor(256 * vectors)
    for query in range(3, 700, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(whole)), -scores)) if i != query and np.isfinite(scores[i])][:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert got == [(n + 1, i, scores[i]) for n, i in enumerate(order)]
    few = vector_topk.exact_top_k(table.where("vec_id < 3"), F.col("vec_id") == 0, k=5).collect()
    assert len(few) == 2 and vector_topk.exact_top_k(table.limit(0), F.lit(True), k=5).collect() == []


def test_exact_search_takes_components_of_any_size(spark):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((300, 8)).astype(np.float32).astype(float)
    vectors[5, 2], vectors[6, 2], vectors[7, 1], vectors[8] = 100_000, -3e9, 1e12, 0
    vectors[9, 0], vectors[10, 0], vectors[11, 3] = 3e38, -3e38, 2.0 ** 54
    table = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score string")
    rows = vector_topk.exact_top_k(table, F.col("vec_id") < 12, k=5).collect()
    largest = 2 ** 63 - 1
    held = lambda x: max(-largest, min(largest, x))
    whole = [[held(math.floor(256 * x)) for x in v] for v in vectors.tolist()]
    for query in range(12):
        scores = sorted((-held(sum(a * b for a, b in zip(whole[query], v))), i) for i, v in enumerate(whole) if i != query)
        assert sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]


def test_graph_search_finds_the_nearest(spark):
    table, vectors = vector_table(spark)
    vectors[-1] = np.nan  # zero vectors take no part
    rows = vector_graph.nearest_neighbours(table, F.col("vec_id") % 50 == 3, k=10).collect()
    found = 0
    for query in range(3, 700, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(vectors)), distance)) if i != query][:10]
        got = [r for r in rows if r.query_id == query]
        assert all(r.score == pytest.approx(distance[r.vec_id], abs=1e-12) for r in got) and len(got) == 10
        found += len({r.vec_id for r in got} & set(order))
    assert found >= 0.9 * 140
    few = vector_graph.nearest_neighbours(table.where("vec_id < 4"), F.col("vec_id") == 0, k=10).collect()
    assert len(few) == 3 and vector_graph.nearest_neighbours(table.limit(0), F.lit(True), k=10).collect() == []


def test_graph_settles_from_small_start_blocks(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((4000, 12)).astype(np.float32).astype(float)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<float>")
    near = {r.a: set(r.neighbours) for r in vector_graph.build_graph(nodes, start_rows=4).collect()}
    norms = (vectors ** 2).sum(axis=1)
    distance = norms[:, None] + norms - 2 * vectors @ vectors.T
    np.fill_diagonal(distance, np.inf)
    nearest = np.argpartition(distance, 10, axis=1)[:, :10]
    assert np.mean([len(near[i] & set(row)) / 10 for i, row in enumerate(nearest.tolist())]) > 0.97


def test_search_reaches_clusters_without_an_entry_point(spark):
    # Pairs of vectors, each linked only within itself: more pairs than entry points.
    nodes = spark.range(2400).select("id", F.array(F.floor(F.col("id") / 2) * 100 + F.col("id") % 2, F.lit(1)).cast("array<float>").alias("vector"))
    graph = nodes.select(F.col("id").alias("a"), F.array(F.col("id").bitwiseXOR(F.lit(1))).alias("neighbours"))
    queries = nodes.where("id % 80 = 0").select(F.col("id").alias("query_id"), F.col("vector").alias("query_vector"), F.col("id").alias("own_node"))
    found = vector_graph.search_graph(graph, nodes, queries).where("node = query_id + 1 and distance = 1")
    assert found.count() == 30


@pytest.mark.parametrize("search", [vector_topk.exact_top_k, vector_graph.nearest_neighbours])
def test_vectors_are_compared_within_their_own_length(spark, search):
    rows = [(i, [1.0, i / 8]) for i in range(6)] + [(6, [1.0, 1.0, 1.0]), (7, [1.0, 1.0, 2.0]), (8, [9.0] * 5)]
    found = search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id").isin(0, 6, 8), k=9).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, i) for i in range(1, 6)} | {(6, 7)} and len(found) == 6
