"""Column -> Column helpers for cleaning and tagging.

Every helper returns a built-in Spark expression, so the work stays inside
whole-stage code generation; none of them runs Python per row.

Regular expressions run on Java's engine. Two differences from Python's ``re``
matter for campaign data: Java's ``.`` also stops at ``\\r`` and a few Unicode
line separators, and Java's ``\\s`` is ASCII-only. ``(?d)`` restricts line
terminators to ``\\n`` (as in Python) and ``PY_WHITESPACE`` lists the characters
Python's ``\\s`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignkit import schema

# The characters Python's str.isspace() accepts, as a regex class that Java
# and RE2 both read.
PY_WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Flags put in front of every rule pattern: Unicode classes (\w, \d, \s, \b as
# Python's str patterns see them) and '\n' as the only line terminator.
RULE_FLAGS = "(?Ud)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raise_if(cond: Column, message: Column | str, value: Column) -> Column:
    """``value``, or a job failure with ``message`` where ``cond`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(cond, F.raise_error(msg)).otherwise(value)


def strip_float_suffix(c: Column | str) -> Column:
    """Remove one trailing '.0' ('12.0' -> '12', '12.00' unchanged)."""
    return F.regexp_replace(_col(c), r"\.0\z", "")


def strip_id(c: Column | str) -> Column:
    """Clean an id: drop one trailing '.0', then the leading zeros of an
    all-digit value (one '0' stays for an all-zero value)."""
    s = strip_float_suffix(c)
    return F.when(s.rlike(r"^[0-9]+\z"), F.regexp_replace(s, r"^0+(?=[0-9])", "")).otherwise(s)


def counter_value(c: Column | str) -> Column:
    """The number a report counter stands for, thousands commas removed; NULL
    for anything but a base-10 integer."""
    digits = F.regexp_replace(_col(c), ",", "")
    return F.when(digits.rlike(r"^\s*[+-]?[0-9]+\s*\z"), digits.try_cast("bigint"))


def executed_date_value(c: Column | str) -> Column:
    """The date of a ``yyyyMMdd`` text; NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.call_function("try_to_date", c, F.lit("yyyyMMdd")))


def parse_counter(c: Column | str, name: str | None = None) -> Column:
    """Report counter as a bigint: thousands commas removed, NULL read as 0.
    Anything else that is not a base-10 integer fails the job."""
    c = _col(c)
    value = counter_value(c)
    label = name or "counter"
    return (
        F.when(c.isNull(), F.lit(0).cast("bigint"))
        .when(value.isNotNull(), value)
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {label}: '"), c, F.lit("'"))))
    )


def campaign_key(campaign_id: Column | str) -> Column:
    """Campaign key: exactly four zeros in front of the cleaned id."""
    return F.concat(F.lit(schema.KEY_PREFIX), _col(campaign_id))


def parse_executed_date(c: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` text into a date; NULL stays NULL and any other
    text fails the job."""
    c = _col(c)
    parsed = executed_date_value(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed executed date: '"), c, F.lit("'")))
    )


def mask_title_placeholder(c: Column | str) -> Column:
    """Replace the span from the first '|' to the last '|' of each line of an
    e-mail title with 'First Name'."""
    return F.regexp_replace(_col(c), r"(?d)\|.*\|", "First Name")


def strip_qc_marker(c: Column | str) -> Column:
    """Delete every '[QC]' and then every 'QC]', each with the white space
    after it. Case-sensitive."""
    first = F.regexp_replace(_col(c), r"\[QC\]" + PY_WHITESPACE + "*", "")
    return F.regexp_replace(first, r"QC\]" + PY_WHITESPACE + "*", "")


def recode_market(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Map full market names to codes, exactly and case-sensitively; any other
    value passes through."""
    c = _col(c)
    mapping = schema.MARKET_CODES if mapping is None else mapping
    out = None
    for name, code in mapping.items():
        out = (F.when(c == name, F.lit(code)) if out is None else out.when(c == name, F.lit(code)))
    return c if out is None else out.otherwise(c)


def contains_any(c: Column | str, words: list[str]) -> Column:
    """True when the lower-cased text contains any of ``words`` (also inside
    other words); NULL for a NULL text."""
    low = F.lower(_col(c))
    cond = None
    for w in words:
        hit = low.contains(w)
        cond = hit if cond is None else (cond | hit)
    return cond if cond is not None else F.lit(False)


def name_slice(name: Column | str, product: Column | str, start: int = 3, length: int = 5) -> Column:
    """Characters ``start`` to ``start + length - 1`` (1-based, in code points)
    of name followed by product, lower-cased. A NULL product counts as ''."""
    joined = F.concat(_col(name), F.coalesce(_col(product), F.lit("")))
    return F.lower(F.substring(joined, start, length))


def creative_path(market: Column | str, key: Column | str) -> Column:
    """Relative path of a campaign's creative: '<market lower-cased>/<key>.txt'.
    NULL when the market is NULL."""
    return F.concat(F.lower(_col(market)), F.lit("/"), _col(key), F.lit(".txt"))


def key_from_path(path: Column | str) -> Column:
    """Campaign key of a creative: its file name without a final '.txt'."""
    return F.regexp_replace(F.substring_index(_col(path), "/", -1), r"\.txt\z", "")


def market_from_path(path: Column | str) -> Column:
    """Market folder of a creative path: the part before the first '/'."""
    return F.substring_index(_col(path), "/", 1)


def normalize_newlines(c: Column | str) -> Column:
    """Turn every CR LF pair and every remaining CR into LF."""
    return F.regexp_replace(_col(c), "\r\n?", "\n")


def decode_file_uri(c: Column | str) -> Column:
    """Decode a URL-encoded file path as Spark reports it in
    ``_metadata.file_path``; a literal '+' stays a '+'."""
    return F.url_decode(F.replace(_col(c), F.lit("+"), F.lit("%2B")))


def rule_regex(lower_pattern: Column | str) -> Column:
    """Java regex for a lower-cased rule pattern, with the rule flags."""
    return F.concat(F.lit(RULE_FLAGS), _col(lower_pattern))


def rule_prefix(lower_pattern: Column | str) -> Column:
    """Literal part of a lower-cased rule pattern: everything before its
    first '['."""
    return F.substring_index(_col(lower_pattern), "[", 1)


def first_match_position(text: Column | str, lower_pattern: Column | str) -> Column:
    """1-based code-point position where the pattern first matches the text.

    A lazy scan up to a lookahead of the pattern captures exactly the text in
    front of the first match, and its length counts code points (Spark's
    ``regexp_instr`` counts UTF-16 units instead)."""
    probe = F.concat(F.lit(RULE_FLAGS + "^(?s:.*?)(?=(?:"), _col(lower_pattern), F.lit("))"))
    return F.length(F.call_function("regexp_extract", _col(text), probe, F.lit(0))) + F.lit(1)


def rule_position(lower_text: Column | str, lower_pattern: Column | str) -> Column:
    """Position of a matching rule in a lower-cased text: the first occurrence
    of the pattern's literal prefix (1 for an empty prefix), or, when that
    prefix does not occur, the start of the pattern's first match."""
    found = F.instr(_col(lower_text), rule_prefix(lower_pattern))
    return F.when(found > 0, found).otherwise(first_match_position(lower_text, lower_pattern)).cast("bigint")


def join_models(c: Column | str) -> Column:
    """Render a model list as comma-joined text."""
    return F.array_join(_col(c), ",")


def split_models(c: Column | str) -> Column:
    """Split comma-joined models into a list, without trimming items."""
    return F.split(_col(c), ",", -1)


def pick_main_model(models: Column | str) -> Column:
    """The main model of a list ordered by first mention: its first item, NULL
    for a NULL or empty list."""
    return F.get(_col(models), 0)


def remove_owned_model(models: Column | str, owned: Column | str) -> Column:
    """A post-purchase campaign's text models without the model the customer
    already owns; NULL when nothing remains."""
    rest = F.array_remove(_col(models), _col(owned))
    return F.when(F.size(rest) > 0, rest)


def choose_model(name_model: Column | str, text_models: Column | str, ppc: Column) -> Column:
    """The campaign's model: the name model when there is one, else the main
    text model; a post-purchase campaign with a name model takes the first
    text model other than the owned one."""
    n, t = _col(name_model), _col(text_models)
    return (F.when(n.isNull(), pick_main_model(t))
            .when(ppc, pick_main_model(remove_owned_model(t, n)))
            .otherwise(n))


def prepend_model(models: Column | str, model: Column | str) -> Column:
    """The model list with ``model`` in front, unless ``model`` occurs in the
    comma-joined list as text (also inside a longer name); a NULL list gives
    just ``model``."""
    t, n = _col(models), _col(model)
    return (F.when(t.isNull(), F.array(n))
            .when(join_models(t).contains(n), t)
            .otherwise(F.concat(F.array(n), t)))


def derive_delivery_failed(channel: Column | str, bounced: Column | str, targeted: Column | str,
                           delivered: Column | str) -> Column:
    """Failed deliveries: bounced customers for e-mail, targeted minus
    delivered for every other channel."""
    return (F.when(_col(channel) == "EMAIL", _col(bounced))
            .otherwise(_col(targeted) - _col(delivered)).cast("bigint"))


def label_push_basis(channel: Column | str, targeted: Column | str, push_outbound: Column | str) -> Column:
    """Which events make up a non-e-mail campaign's targeted count: outbound
    pushes only, or outbound plus delivered; NULL for e-mail."""
    t, o = _col(targeted), _col(push_outbound)
    return (F.when(_col(channel) == "EMAIL", F.lit(None).cast("string"))
            .when(t == o, F.lit(schema.PUSH_BASIS_OUTBOUND))
            .when(t > o, F.lit(schema.PUSH_BASIS_OUTBOUND_DELIVERED)))
