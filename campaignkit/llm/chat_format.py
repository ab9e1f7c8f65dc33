r"""Conversations as training text, built from Spark expressions only.

A conversation becomes runs of turns, each run under one role:

    <s>user\nHello</s><s>assistant\nHi</t>How can I help?</s>

Adjacent turns of one role are merged into a run, with ``</t>`` between them.
Control strings inside texts (also those of other common chat templates) get a
backslash before their last character, one more if they have some already, so
that no text can end or start a turn and every text can be read back.

The result is an array of segments with a flag saying whether the loss is
computed on them; joined, they are the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_START, RUN_END, NEXT_TURN = "<s>", "</s>", "</t>"
LEARNED_ROLE = "assistant"

# A control string: its head, backslashes added so far, its last character.
CONTROL = r"(</?s|</t|\[/?INST)(\\*)([>\]])"
ESCAPED = r"(</?s|</t|\[/?INST)(\\*)\\([>\]])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _joined(texts: Column) -> Column:
    return F.array_join(texts, "")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): conv_id,
    ``segments``, an array of (text, loss). Turns are ordered by ``turn``, ties
    by role and text; repeated rows stay. A null role or text is empty. Other
    columns are ignored."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def segments(item: Column, i: Column) -> Column:
        same_run = F.when(i > 0, F.get("turns", i - 1)["role"] == item["role"]).otherwise(False)
        new_run = F.concat(F.when(i > 0, F.lit(RUN_END)).otherwise(""), F.lit(RUN_START), F.url_encode(item["role"]), F.lit("\n"))
        return F.array(F.struct(F.when(same_run, F.lit(NEXT_TURN)).otherwise(new_run).alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(item["text"]).alias("text"), (item["role"] == learned_role).alias("loss")))

    end = F.array(F.struct(F.lit(RUN_END).alias("text"), F.lit(False).alias("loss")))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), end).alias("segments")))


def formatted_text(segments: Column) -> Column:
    """The text that a model is trained on."""
    return _joined(segments["text"])


def loss_text(segments: Column) -> Column:
    """All text that the loss is computed on, unescaped."""
    return _joined(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    def turns_of(run: Column) -> Column:
        head = F.substring_index(run, "\n", 1)
        role = F.url_decode(F.substr(head, F.lit(len(RUN_START) + 1)))
        texts = F.split(F.substr(run, F.length(head) + 2), NEXT_TURN, -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    runs = F.split(formatted, RUN_END, -1)
    return F.flatten(F.transform(F.slice(runs, 1, F.size(runs) - 1), turns_of))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation, as digests:
    conv_id, n_turns, turns_sha256 (role, newline, text, newline of each turn),
    loss_chars, loss_sha256 (text under the loss) and formatted_chars."""
    return (formatted.select("conv_id", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
            .select("conv_id", "formatted", "loss", read_turns(F.col("formatted")).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(_joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256)
                    .alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
