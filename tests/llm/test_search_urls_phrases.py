"""Ranked search and collocations against plain Python versions, and the URL
filter on hosts it has not seen. All texts and addresses are made up for these
tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from campaignkit.llm import lexical_search, phrases, url_filter

LOWER = {i: i + 32 for i in range(65, 91)}
ODD_TEXTS = [None, "", " ", "ONE", "é É \x1c\x00 字字", "the " * 30_000, "don't-stop_me", "\ufeffa\u00a0b 😀"]


def made_up_texts(seed, count):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Été", "x-y", "字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [rng.choice([" ", "  ", ", ", "\n", "\t"]).join(rng.choices(words, weights, k=rng.randint(0, 80))) for _ in range(count)]
    return ODD_TEXTS + texts + texts[:20]


def best_documents(docs, queries, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1)))
    out = []
    for q, text in queries:
        found = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(weight(t) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score and i is not None:
                found.append((-score, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 50)
    texts = made_up_texts(1, 400)
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "w1 w2")]
    queries = [(1, "w40 w41 w1 the"), (2, "W7, w7; ÉTÉ 字"), (3, None), (4, "nowhere"), (5, " ".join(f"w{i}" for i in range(60)))]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    asked = spark.createDataFrame(queries + queries[:1] + [(None, "w1")], "item_id long, text string")
    got = sorted(map(tuple, lexical_search.search_texts(table, asked, k=7).collect()))
    assert got == best_documents(docs, queries, 7)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 100)  # several turns
    assert sorted(map(tuple, lexical_search.search_texts(table, asked, k=7).collect())) == got
    assert lexical_search.search_texts(table.limit(0), asked).collect() == []
    assert lexical_search.search_texts(table, asked.limit(0)).collect() == []


def best_phrases(rows, top, least, contained):
    found, n = defaultdict(Counter), Counter()
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[language or "und"] += len(words)
            for k in range(1, 6):
                found[language or "und"].update(zip(*(words[i:] for i in range(k))))
    out = []
    for language, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * b >= contained * f[q[i:j]]}
        scored = []
        for p in frequent.keys() - inside:
            score, cut = min((1000 * f[p] * n[language] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(language, rank, p.decode(), -a, l, r, n[language], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 900)  # several automata per task and range
    monkeypatch.setattr(phrases, "BLOCK_LENGTH", 2000)
    rng = random.Random(2)
    texts = made_up_texts(3, 500) + ["new york city hall", "New York City. Hall"] * 12 + ["one\x01two three"] * 9
    rows = [(rng.choice(["en", "en", "en", "de", None]), t) for t in texts]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("clash")).repartition(5)
    for contained in (100, 60):
        got = phrases.collocations(docs, top=150, least=8, contained=contained)
        assert sorted(map(tuple, got.collect())) == best_phrases(rows, 150, 8, contained)
    assert phrases.collocations(docs.limit(0)).collect() == [] and phrases.collocations(docs, least=10 ** 9).collect() == []


def test_automata_share_equal_ends_and_add_up():
    counted = [(("en", a), {"x": 2, "y": 3}) for a in "abc"] + [(("en", "d"), {"x": 2})]
    automaton = phrases.build_automaton(iter(counted))
    assert automaton["en"]["a"] is automaton["en"]["c"] and list(phrases.ends_of(automaton)) == counted
    total = {}
    for _ in range(2):
        phrases.add_automaton(total, automaton)
    assert list(phrases.ends_of(total)) == [(p, {w: 2 * n for w, n in c.items()}) for p, c in counted]
    assert phrases.count_of(automaton, ("en", "b", "y")) == 3 and phrases.build_automaton([]) == {}


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
ADDRESSES = [
    ("http://A.Example.COM/en/1?x=/en/", "a.example.com", "/en/1", "example.com/en/"), ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"), ("http://com/", "com", "/", "com/"), ("http://x.com", "x.com", "", None),
    ("ftp://b.net/es/#a://c.com/", "b.net", "/es/", "net/es/"), ("http://b.net/ES/", "b.net", "/ES/", None), ("b.net/es/", "", "", None), ("", "", "", None), (None, "", "", None),
    ("http://ü.net?q#/es/", "ü.net", "", None), ("http://long.org/" + "a/" * 200_000, "long.org", "/" + "a/" * 200_000, None),
]


def test_the_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, a[0], "clash") for i, a in enumerate(ADDRESSES + ADDRESSES[:1])], "page_id long, url string, verdict string")
    model = url_filter.train_urls(url_filter.labelled_by_rules(pages.limit(0), RULES))
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, RULES, model).collect()}
    assert len(rows) == len(ADDRESSES) + 1
    for i, (_, host, path, rule) in enumerate(ADDRESSES):
        assert (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == (host, path, rule, RULES.get(rule, "allow"))
    assert url_filter.filter_urls(pages.limit(0), RULES, model).collect() == []


def test_spelling_is_learned_for_unseen_hosts(spark):
    rng = random.Random(4)
    name = lambda: "".join(rng.choices("abcdefghij", k=8))
    bad = lambda: rng.choice([f"http://{name()}-casino.org/{name()}", f"http://{name()}.org/free-bonus/{name()}"])
    good = lambda: rng.choice([f"http://{name()}.org/docs/{name()}", f"http://library-{name()}.org/{name()}"])
    rows = [(bad(), True) for _ in range(150)] + [(good(), False) for _ in range(250)] + [(None, None), ("", None)]
    model = url_filter.train_urls(spark.createDataFrame(rows, "url string, blocked boolean"))
    unseen = spark.createDataFrame([(bad(), "block") for _ in range(100)] + [(good(), "allow") for _ in range(100)], "url string, wanted string")
    assert url_filter.filter_urls(unseen, {}, model).where("verdict = wanted").count() > 190
