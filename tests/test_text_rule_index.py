"""Text rules matched through the index give the same rows as rules tried one
by one, for sheets of any kind. Texts and rules are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from campaignkit.operators import text_tagging

PATTERNS = ["kestrel[ -]?7", "KST-?07", "[0-9]{2}-inch oriole", "tern[ -]?8[^0-9]", "a|b9", "(lark)+ x", "x{2}yz", r"wren\.3", r"wren\d", "é?tern", "", "ab+c", "[]a]bc",
            "abc?d*e", "straße", "jay$", "^owl", "ab.cd", r"\x6fwl", "ow?", r"a\\b"]
REQUIRED = ["kestrel", "kst", "-inch oriole", "tern", "", "", "yz", "wren", "wren", "", "", "ab", "", "ab", "", "jay", "owl", "ab", "", "o", ""]


def test_required_text(spark):
    rows = spark.createDataFrame(list(enumerate(PATTERNS)), "i int, p string").select("i", text_tagging.required_text(F.lower("p"))).collect()
    assert {r[0]: r[1] for r in rows} == dict(enumerate(REQUIRED))


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)
    parts = ["Kestrel 7", "kestrel-7", "kst07", "21-inch ORIOLE", "tern 8 ", "tern 88", "b9", "larklark x", "xxyz", "wren.3", "wren5", "étern", "abbbc", "]bc", "abde",
             "STRASSE straße", "jay", "owl", "ab\ncd", "ab-cd", "a\\b", "model 123 pro", "model 7", "😀", "\n"]
    rows = [(f"t{i}", rng.choice([" ", "", "  "]).join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(300)]
    return spark.createDataFrame(rows + [("null", None), ("long", "word " * 50_000 + "owl 9")], "creative_path string, text string").cache()


def test_index_equals_rules_tried_one_by_one(spark, texts):
    rules = spark.createDataFrame([(i, p, f"M{i % 5}") for i, p in enumerate(p for p in PATTERNS if p != "[]a]bc")] + [(3, "other", None)], "rule_ord long, Pattern string, Model string")
    each = sorted(map(tuple, text_tagging.match_text_rules(texts, rules).collect()), key=str)
    for block in (20_000, 5):
        assert sorted(map(tuple, text_tagging.match_text_rules(texts, rules, max_literals=0, max_block=block).collect()), key=str) == each
    assert len(each) > 1000 and text_tagging.match_text_rules(texts, rules.limit(0)).collect() == []


def test_twenty_thousand_rules(spark, texts):
    rules = [(i, f"model[ -]?{i} pro", f"M{i}") for i in range(20_000)] + [(20_000, "owl ?9", "Owl"), (20_001, "model 7", "Seven")]
    sheet = spark.createDataFrame(rules, "rule_ord long, Pattern string, Model string")
    found = {(r.creative_path, r.rule_ord) for r in text_tagging.match_text_rules(texts, sheet).collect()}
    wanted = set()
    for r in texts.where("text is not null").collect():
        low = r.text.lower()
        wanted |= {(r.creative_path, int(n)) for n in re.findall(r"model[ -]?(\d+) pro", low)}
        wanted |= {(r.creative_path, 20_000)} if re.search("owl ?9", low) else set()
        wanted |= {(r.creative_path, 20_001)} if "model 7" in low else set()
    assert found == wanted and len(wanted) > 100
