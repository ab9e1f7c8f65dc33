"""The title and name rules compared with a direct Python statement of them,
on generated strings (white space of many kinds, pipes, markers, emoji and
line breaks). Each generated batch runs as one Spark job."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campaignkit.functions import columns as C

ALPHABET = list("ab|QC[] xyZ") + ["\t", "\n", "\r", "\x0b", "\x1c", "\x85", "\xa0", " ", "　",
                                  "\U0001F600", "ก", "ß"]
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr.alias("out")).collect()]


@SETTINGS
@given(values=TEXTS)
def test_mask_title_placeholder_matches_python(spark, values):
    want = [re.sub(r"\|.*\|", "First Name", v) for v in values]
    assert _run(spark, values, C.mask_title_placeholder("s")) == want


@SETTINGS
@given(values=TEXTS)
def test_strip_qc_marker_matches_python(spark, values):
    want = [re.sub(r"QC\]\s*", "", re.sub(r"\[QC\]\s*", "", v)) for v in values]
    assert _run(spark, values, C.strip_qc_marker("s")) == want


@SETTINGS
@given(pairs=st.lists(st.tuples(st.text(alphabet=ALPHABET, max_size=10),
                                st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=6))),
                      min_size=1, max_size=40))
def test_name_slice_matches_python(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, name string, product string")
    got = [r[0] for r in df.orderBy("i").select(C.name_slice("name", "product")).collect()]
    assert got == [(a + (b or ""))[2:7].lower() for a, b in pairs]


# A small rule sheet made up for the test: literal rules, rules with a class
# after the literal prefix, one starting with a class, and models with
# several rules.
RULES = [("gx[0-9]", "GX"), ("alpha", "A"), ("beta\\s*one", "B"), ("[0-9]{2}z", "N"), ("al", "A"), ("gx", "GX"),
         ("omega", "O")]
TOKENS = ["alpha", "ALPHA", "al", "beta one", "beta  one", "gx", "gx7", "GX9", "12z", "omega", "x", " ", "\n",
          "\U0001F600"]


def _python_tags(text: str) -> list[str] | None:
    low = text.lower()
    first: dict[str, tuple[int, int]] = {}
    for order, (pattern, model) in enumerate(RULES):
        found = re.search(pattern, low)
        if not found or model in first:
            continue
        prefix = pattern.split("[", 1)[0]
        at = low.find(prefix)
        first[model] = (at + 1 if at >= 0 else found.start() + 1, order)
    return [m for m, _ in sorted(first.items(), key=lambda kv: kv[1])] or None


@SETTINGS
@given(texts=st.lists(st.lists(st.sampled_from(TOKENS), max_size=8).map("".join), min_size=1, max_size=30))
def test_text_tags_match_brute_force(spark, texts):
    from campaignkit.operators import text_tagging

    df = spark.createDataFrame([(f"m/{i}.txt", t) for i, t in enumerate(texts)], "creative_path string, text string")
    rules = spark.createDataFrame([(i, p, m) for i, (p, m) in enumerate(RULES)],
                                  "rule_ord long, Pattern string, Model string")
    got = {r["creative_path"]: r["All_Models"].split(",") for r in text_tagging.tag_texts(df, rules).collect()}
    want = {f"m/{i}.txt": _python_tags(t) for i, t in enumerate(texts)}
    assert got == {k: v for k, v in want.items() if v is not None}


def _python_reconcile(name, ppc, text):
    if name is None:
        return (text[0] if text else None), text
    if ppc == 1:
        rest = [m for m in (text or []) if m != name]
        return (rest[0] if rest else None), (rest or None)
    if text is None:
        return name, [name]
    return name, (text if name in ",".join(text) else [name, *text])


MODELS = st.sampled_from(["A", "B", "AB", "", "C"])


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), MODELS), st.sampled_from([0, 1]),
                               st.one_of(st.none(), st.lists(MODELS, min_size=1, max_size=4))),
                     min_size=1, max_size=40))
def test_reconcile_matches_python(spark, rows):
    from campaignkit.operators import reconcile

    df = spark.createDataFrame([(i, n, p, t) for i, (n, p, t) in enumerate(rows)],
                               "i int, Model string, PPC int, text_models array<string>")
    got = [(r["Model"], r["All_Models"]) for r in reconcile.reconcile_tags(df).orderBy("i").collect()]
    assert got == [_python_reconcile(n, p, t) for n, p, t in rows]


IDS = st.text(alphabet=list("0012.9a"), max_size=7)


@SETTINGS
@given(values=st.lists(IDS, min_size=1, max_size=40))
def test_strip_id_matches_python(spark, values):
    def python(v):
        s = re.sub(r"\.0\Z", "", v)
        return (s.lstrip("0") or "0") if re.fullmatch(r"[0-9]+", s) else s
    assert _run(spark, values, C.strip_id("s")) == [python(v) for v in values]


@SETTINGS
@given(numbers=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10**12)), min_size=1, max_size=40))
def test_parse_counter_matches_python(spark, numbers):
    texts = [None if n is None else f"{n:,}" for n in numbers]
    assert _run(spark, texts, C.parse_counter("s")) == [0 if n is None else n for n in numbers]


KEYS = st.sampled_from(["1", "2", "3", "4", "5"])
VALUES = st.one_of(st.none(), st.sampled_from(["x", "y", ""]))


@SETTINGS
@given(target=st.lists(st.tuples(KEYS, VALUES), max_size=12),
       batch=st.dictionaries(KEYS, VALUES, max_size=5))
def test_upsert_matches_python(spark, target, batch):
    from collections import Counter

    from campaignkit.operators import merge

    schema = "HYBRIS_ID string, v string"
    t = spark.createDataFrame(target, schema)
    b = spark.createDataFrame(list(batch.items()), schema)
    got = Counter(tuple(r) for r in merge.upsert(t, b, {"v": "v"}).collect())
    known = {k for k, _ in target}
    want = Counter([(k, batch[k] if k in batch else v) for k, v in target]
                   + [(k, v) for k, v in batch.items() if k not in known])
    assert got == want
