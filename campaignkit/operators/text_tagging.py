"""Tagging creative texts with the models their text mentions.

Every text is searched with every rule of the text rule sheet, both
lower-cased. A model's position in a text is the first occurrence of its first
matching rule's literal prefix (the pattern up to its first '['), falling back
to the start of the rule's first match when that prefix does not occur; the
models of a text are then ordered by position, ties by sheet order.

Small sheets become one expression that tries each rule on the text, so every
pattern is compiled once and no text leaves its row. Large sheets are turned
into an index: each rule has a few letters that any text it matches must hold,
and only the rules whose letters occur in a text are tried on it (see
``match_text_rules``). Either way the texts are rebalanced over the cluster
first (the matching dwarfs the cost of moving them), lower-cased once and
dropped right after the positions are computed, so the aggregates that follow
shuffle only match rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaignkit.functions import columns as C
from campaignkit.sources.tables import staged

# Rules tried one by one on every text; larger sheets are indexed.
MAX_LITERAL_RULES = 200
# Rules broadcast to every task at once; larger sheets take several turns.
MAX_BROADCAST_RULES = 20_000
# Characters of a rule that a text is looked up by.
GRAM = 3


def prepare_text_rules(rules: DataFrame) -> DataFrame:
    """rule_ord, Model, the lower-cased pattern, its Java regex and its literal
    prefix."""
    low = F.lower(F.col("Pattern"))
    return rules.select(
        F.col("rule_ord").cast("bigint").alias("rule_ord"),
        F.col("Model"),
        low.alias("_lpattern"),
        C.rule_regex(low).alias("_regex"),
    )


def _lowered_texts(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Texts rebalanced by key over the cluster, then lower-cased.

    Matching costs far more per byte than moving the text, so the texts are
    shuffled once whatever file layout they arrived in (a few large files
    would otherwise leave most cores idle). The rebalance lets adaptive
    execution split partitions above the advisory size and merge small ones
    only down to about one per core, so the partition count follows the text
    volume at any scale."""
    spread = texts.select(key, text).hint("rebalance", key)
    return spread.select(F.col(key), F.lower(F.col(text)).alias("_ltext"))


def required_text(lower_pattern: Column) -> Column:
    """The longest stretch of plain characters that every match of a pattern
    holds; '' where that isn't certain (alternatives, groups, unusual escapes or
    characters beyond ASCII)."""
    gap = "\n"
    unclear = lower_pattern.rlike(r"[|()]|\\[^\W_dswb]|\\\\|[^\x20-\x7E]")
    plain = F.regexp_replace(lower_pattern, r"\\.", gap)
    plain = F.regexp_replace(plain, r"\[\^?[^\]]+\]", gap)
    plain = F.regexp_replace(plain, r"(?s).(\?|\*|\{[^}]*\})", gap)
    plain = F.regexp_replace(plain, r"[.+^$]", gap)
    pieces = F.array_sort(F.split(plain, gap), lambda x, y: F.length(y) - F.length(x))
    return F.when(unclear | plain.rlike(r"[\[\]{}?*]"), "").otherwise(F.get(pieces, 0))


def _text_grams(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{GRAM}}}))"), F.lit(1)))


def _positioned(matched: DataFrame, key: str) -> DataFrame:
    return matched.select(F.col(key), "rule_ord", "Model", C.rule_position("_ltext", "_lpattern").alias("pos"))


def _match_each(lowered: DataFrame, rules: list[Row], key: str) -> DataFrame:
    hits = [F.when(F.call_function("regexp_like", F.col("_ltext"), F.lit(r["_regex"])),
                   F.struct(F.lit(r["rule_ord"]).cast("bigint").alias("rule_ord"), F.lit(r["Model"]).cast("string").alias("Model"),
                            C.rule_position("_ltext", F.lit(r["_lpattern"])).alias("pos"))) for r in rules]
    found = F.array_compact(F.array(*hits)).cast("array<struct<rule_ord:bigint,Model:string,pos:bigint>>")
    return lowered.select(F.col(key), F.explode(found).alias("hit")).select(key, "hit.*")


def _match_indexed(lowered: DataFrame, prepared: DataFrame, key: str, max_block: int) -> DataFrame:
    """Texts meet a rule only through the rarest letters that the rule needs;
    rules without such letters are tried on every text."""
    required = staged(prepared.withColumn("_required", required_text(F.col("_lpattern"))), "text-rules")
    grams = required.select("rule_ord", "_lpattern", F.explode(_text_grams(F.col("_required"))).alias("_gram"))
    rarest = (grams.join(grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_rules")), "_gram")
              .groupBy("rule_ord", "_lpattern").agg(F.min(F.struct("_rules", "_gram")).getField("_gram").alias("_gram")))
    indexed = staged(required.join(rarest, ["rule_ord", "_lpattern"], "left"), "text-rules")
    blocks = -(-indexed.count() // max_block) or 1
    occurs = F.call_function("regexp_like", F.col("_ltext"), F.col("_regex"))
    by_gram = lowered.select(key, "_ltext", F.explode(_text_grams(F.col("_ltext"))).alias("_gram"))
    found = []
    for block in range(blocks):
        part = indexed.where(F.pmod(F.xxhash64("rule_ord"), F.lit(blocks)) == block)
        found.append(_positioned(by_gram.join(F.broadcast(part), "_gram").where(F.col("_ltext").contains(F.col("_required")) & occurs), key))
        found.append(_positioned(lowered.join(F.broadcast(part.where("_gram is null").drop("_gram")), occurs), key))
    return reduce(DataFrame.unionByName, found)


def match_text_rules(texts: DataFrame, rules: DataFrame, key: str = "creative_path", text: str = "text",
                     max_literals: int = MAX_LITERAL_RULES, max_block: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Every (text, rule) pair whose regex occurs in the text, ignoring case,
    with the rule's position. Sheets of more than ``max_literals`` rules are
    indexed and broadcast in blocks of about ``max_block``. Columns: key,
    rule_ord, Model, pos."""
    lowered = _lowered_texts(texts, key, text)
    prepared = prepare_text_rules(rules)
    few = prepared.limit(max_literals + 1).collect()
    return _match_each(lowered, few, key) if len(few) <= max_literals else _match_indexed(lowered, prepared, key, max_block)


def first_rule_per_model(matches: DataFrame, key: str = "creative_path") -> DataFrame:
    """Per text and model, the first matching rule in sheet order and its
    position. Columns: key, Model, rule_ord, pos."""
    return matches.groupBy(key, "Model").agg(
        F.min("rule_ord").alias("rule_ord"),
        F.min_by("pos", "rule_ord").alias("pos"),
    )


def _ordered_models(matches: DataFrame, key: str) -> DataFrame:
    """Per text, its models in the order in which the text names them: the
    first rule of each model, sorted by position, then rule order."""
    first = first_rule_per_model(matches, key)
    ranked = F.array_sort(F.collect_list(F.struct("pos", "rule_ord", "Model")))
    return first.groupBy(key).agg(ranked.alias("_ranked")).select(key, F.transform("_ranked", lambda h: h["Model"]).alias("models"))


def collect_models(matches: DataFrame, key: str = "creative_path") -> DataFrame:
    """Per text with a match: Main_Model (first in text order) and All_Models
    (comma-joined, text order). Columns: key, Main_Model, All_Models."""
    ordered = _ordered_models(matches, key)
    return ordered.select(F.col(key), C.pick_main_model("models").alias("Main_Model"), C.join_models("models").alias("All_Models"))


def text_tags(texts: DataFrame, rules: DataFrame, key: str = "creative_path", text: str = "text") -> DataFrame:
    """Per text with a match: Main_Model and the model list as an array.
    Columns: key, Main_Model, text_models (array<string>)."""
    ordered = _ordered_models(match_text_rules(texts, rules, key, text), key)
    return ordered.select(F.col(key), C.pick_main_model("models").alias("Main_Model"), F.col("models").alias("text_models"))


def tag_texts(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Creatives tagged with their models. Columns: creative_path, HYBRIS_ID,
    Main_Model, All_Models."""
    tags = text_tags(texts, rules)
    return tags.select(
        "creative_path",
        C.key_from_path("creative_path").alias("HYBRIS_ID"),
        "Main_Model",
        C.join_models("text_models").alias("All_Models"),
    )


def rule_hit_counts(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per text rule: how many creatives it matches and for how many it is the
    first matching rule of its model; rules that match nothing count 0.
    Columns: rule_ord, Pattern, Model, creatives, first_rule_creatives."""
    matches = match_text_rules(texts, rules)
    # One pass over the match rows: a window per (creative, model) marks the
    # model's first rule. Its groups are bounded by the rules of one model.
    per_model = Window.partitionBy("creative_path", "Model")
    flagged = matches.select("rule_ord", (F.col("rule_ord") == F.min("rule_ord").over(per_model)).alias("_first"))
    per_rule = flagged.groupBy("rule_ord").agg(
        F.count(F.lit(1)).alias("creatives"),
        F.count(F.when(F.col("_first"), 1)).alias("first_rule_creatives"),
    )
    sheet = rules.select(F.col("rule_ord").cast("bigint").alias("rule_ord"), "Pattern", "Model")
    out = sheet.join(per_rule, "rule_ord", "left")
    return out.select(
        "rule_ord", "Pattern", "Model",
        F.coalesce("creatives", F.lit(0)).cast("bigint").alias("creatives"),
        F.coalesce("first_rule_creatives", F.lit(0)).cast("bigint").alias("first_rule_creatives"),
    )
