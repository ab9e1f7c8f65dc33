"""What each job returns, stated as DuckDB SQL over the input tables
(registered as views under their table names).

These statements are independent, direct formulations of the job semantics:
window functions instead of ``max_by`` aggregates, ``count(DISTINCT ...)``
instead of flag sums, a cross product filtered by the regex instead of a
broadcast join. The test suite runs each job on Spark and compares it with the
matching statement. Patterns use only regex syntax that Java and RE2 read
alike.
"""

from __future__ import annotations

from campaignkit import schema


def _strip_suffix(c: str) -> str:
    return f"regexp_replace({c}, '\\.0\\z', '')"


def _strip_id(c: str) -> str:
    s = _strip_suffix(c)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN coalesce(nullif(ltrim({s}, '0'), ''), '0') "
            f"ELSE {s} END")


def _counter(c: str) -> str:
    return f"coalesce(CAST(replace({c}, ',', '') AS BIGINT), 0)"


def _contains_any(c: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains(lower({c}), '{w}')" for w in words) + ")"


def _in_list(values: list[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_WS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
_MASK = "regexp_replace(@C@, '\\|.*\\|', 'First Name', 'g')"
_QC = "regexp_replace(regexp_replace(@C@, '\\[QC\\]" + _WS + "*', '', 'g'), 'QC\\]" + _WS + "*', '', 'g')"
_MARKET = "CASE @C@ " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in schema.MARKET_CODES.items()) + " ELSE @C@ END"
_PPC = ("CASE WHEN " + _contains_any("Campaign", schema.POST_PURCHASE_KEYWORDS)
        + " OR Marketing_event = 'On Boarding' OR Marketing_type = 'OnBoarding' THEN 1 ELSE 0 END")
_TEST = _contains_any("Campaign", schema.TEST_KEYWORDS)

REPORT_LINES_SQL = "SELECT report_file, line_no, " + ", ".join(
    f"{r} AS {c}" for r, c in zip(schema.RAW_REPORT_COLUMNS, schema.REPORT_COLUMNS)) + " FROM campaign_report"

SANITIZE_COLUMNS_SQL = REPORT_LINES_SQL

RECODE_MARKET_SQL = (f"SELECT report_file, line_no, {_MARKET.replace('@C@', 'Market_Area')} AS Market_Area "
                     f"FROM ({REPORT_LINES_SQL})")

STRIP_FLOAT_SUFFIX_SQL = ("SELECT report_file, line_no, "
                          + ", ".join(f"{_strip_suffix(c)} AS {c}" for c in schema.DATE_TEXT_COLUMNS) + ", "
                          + ", ".join(f"{_strip_id(c)} AS {c}" for c in schema.ID_COLUMNS)
                          + f" FROM ({REPORT_LINES_SQL})")

PARSE_COUNTERS_SQL = ("SELECT report_file, line_no, " + ", ".join(f"{_counter(c)} AS {c}" for c in schema.COUNTER_COLUMNS)
                      + f" FROM ({REPORT_LINES_SQL})")

CAMPAIGN_KEY_SQL = (f"SELECT report_file, line_no, '0000' || {_strip_id('Campaign_Id')} AS HYBRIS_ID "
                    f"FROM ({REPORT_LINES_SQL}) WHERE Campaign_Id IS NOT NULL")

PARSE_EXECUTED_DATE_SQL = (f"SELECT report_file, line_no, CAST(strptime({_strip_suffix('Executed_Date')}, '%Y%m%d') AS DATE) "
                           f"AS date FROM ({REPORT_LINES_SQL})")

MASK_TITLE_PLACEHOLDER_SQL = (f"SELECT report_file, line_no, {_MASK.replace('@C@', 'Email_Title')} AS Email_Title "
                              f"FROM ({REPORT_LINES_SQL})")

STRIP_QC_MARKER_SQL = (f"SELECT report_file, line_no, {_QC.replace('@C@', 'Email_Title')} AS Email_Title "
                       f"FROM ({REPORT_LINES_SQL})")

DROP_TEST_CAMPAIGNS_SQL = (f"SELECT report_file, line_no, Campaign FROM ({REPORT_LINES_SQL}) "
                           f"WHERE Campaign IS NOT NULL AND NOT {_TEST}")

FLAG_POST_PURCHASE_SQL = f"SELECT report_file, line_no, {_PPC} AS PPC FROM ({REPORT_LINES_SQL})"

OVERRIDE_EVENT_SQL = (f"SELECT report_file, line_no, CASE WHEN {_PPC} = 1 THEN 'On Boarding' ELSE Marketing_event END "
                      f"AS Marketing_event FROM ({REPORT_LINES_SQL})")

_KEPT_LINES = (f"SELECT *, '0000' || {_strip_id('Campaign_Id')} AS HYBRIS_ID FROM ({REPORT_LINES_SQL}) "
               f"WHERE Campaign IS NOT NULL AND NOT {_TEST} AND Campaign_Id IS NOT NULL "
               f"QUALIFY row_number() OVER (PARTITION BY HYBRIS_ID ORDER BY report_file DESC, line_no DESC) = 1")

KEEP_LAST_SQL = f"SELECT HYBRIS_ID, report_file, line_no FROM ({_KEPT_LINES})"


def _clean_column(c: str) -> str:
    if c in schema.DATE_TEXT_COLUMNS:
        return f"{_strip_suffix(c)} AS {c}"
    if c in schema.ID_COLUMNS:
        return f"{_strip_id(c)} AS {c}"
    if c in schema.COUNTER_COLUMNS:
        return f"{_counter(c)} AS {c}"
    if c == "Market_Area":
        return f"{_MARKET.replace('@C@', c)} AS {c}"
    if c == "Email_Title":
        return f"{_QC.replace('@C@', _MASK.replace('@C@', c))} AS {c}"
    if c == "Marketing_event":
        return f"CASE WHEN {_PPC} = 1 THEN 'On Boarding' ELSE Marketing_event END AS {c}"
    return c


CLEAN_REPORT_SQL = ("SELECT " + ", ".join(_clean_column(c) for c in schema.REPORT_COLUMNS)
                    + f", HYBRIS_ID, CAST(strptime({_strip_suffix('Executed_Date')}, '%Y%m%d') AS DATE) AS date, "
                      f"0 AS Test, {_PPC} AS PPC FROM ({_KEPT_LINES})")

RESOLVE_NAME_RULES_SQL = "SELECT lower(Pattern) AS pattern, arg_max_null(Model, rule_ord) AS Model FROM name_rules GROUP BY 1"

_NAME_SLICE = "lower(substring(Campaign || coalesce(Product, ''), 3, 5))"

NAME_SLICE_SQL = f"SELECT HYBRIS_ID, {_NAME_SLICE} AS name_slice FROM ({CLEAN_REPORT_SQL})"

TAG_BY_NAME_SQL = (f"SELECT cl.*, nr.Model FROM ({CLEAN_REPORT_SQL}) cl "
                   f"LEFT JOIN ({RESOLVE_NAME_RULES_SQL}) nr "
                   f"ON {_NAME_SLICE.replace('Campaign', 'cl.Campaign').replace('Product', 'cl.Product')} = nr.pattern")

LOOKUP_NAME_MODEL_SQL = f"SELECT HYBRIS_ID, Model FROM ({TAG_BY_NAME_SQL})"

UNMATCHED_NAME_SLICES_SQL = (f"SELECT {_NAME_SLICE} AS name_slice, count(*) AS campaigns FROM ({TAG_BY_NAME_SQL}) "
                             f"WHERE Model IS NULL GROUP BY 1")

_PATH = "(lower(Market_Area) || '/' || HYBRIS_ID || '.txt')"

CREATIVE_PATH_SQL = f"SELECT HYBRIS_ID, {_PATH} AS creative_path FROM ({CLEAN_REPORT_SQL})"

_SELECTED = (f"SELECT *, {_PATH} AS creative_path FROM ({TAG_BY_NAME_SQL}) "
             f"WHERE Channel = 'EMAIL' AND date > DATE '2024-12-10'")

SELECT_RECENT_EMAILS_SQL = f"SELECT HYBRIS_ID, creative_path FROM ({_SELECTED})"

ATTACH_CREATIVES_SQL = (f"SELECT s.HYBRIS_ID, s.creative_path, c.text FROM ({_SELECTED}) s "
                        f"JOIN creatives c ON s.creative_path = c.creative_path")

MISSING_CREATIVES_SQL = (f"SELECT s.HYBRIS_ID, s.creative_path FROM ({_SELECTED}) s "
                         f"WHERE NOT EXISTS (SELECT 1 FROM creatives c WHERE c.creative_path = s.creative_path)")


def _matches(texts: str) -> str:
    low_p = "lower(r.Pattern)"
    prefix = f"split_part({low_p}, '[', 1)"
    return (f"SELECT t.creative_path, r.rule_ord, r.Model, CAST(CASE WHEN instr(lower(t.text), {prefix}) > 0 "
            f"THEN instr(lower(t.text), {prefix}) "
            f"ELSE length(regexp_extract(lower(t.text), '^((?s:.*?))(?:' || {low_p} || ')', 1)) + 1 END AS BIGINT) AS pos "
            f"FROM ({texts}) t, text_rules r WHERE regexp_matches(lower(t.text), {low_p})")


MATCH_TEXT_RULES_SQL = _matches("SELECT creative_path, text FROM creatives")

RULE_POSITION_SQL = f"SELECT creative_path, rule_ord, pos FROM ({MATCH_TEXT_RULES_SQL})"


def _firsts(matches: str) -> str:
    return (f"SELECT creative_path, Model, min(rule_ord) AS rule_ord, arg_min(pos, rule_ord) AS pos "
            f"FROM ({matches}) GROUP BY creative_path, Model")


FIRST_RULE_PER_MODEL_SQL = _firsts(MATCH_TEXT_RULES_SQL)


def _tag_lists(matches: str) -> str:
    return (f"SELECT creative_path, list(Model ORDER BY pos, rule_ord) AS models "
            f"FROM ({_firsts(matches)}) GROUP BY creative_path")


COLLECT_MODELS_SQL = (f"SELECT creative_path, models[1] AS Main_Model, array_to_string(models, ',') AS All_Models "
                      f"FROM ({_tag_lists(MATCH_TEXT_RULES_SQL)})")

TAG_TEXTS_SQL = (f"SELECT creative_path, regexp_replace(split_part(creative_path, '/', -1), '\\.txt\\z', '') AS HYBRIS_ID, "
                 f"Main_Model, All_Models FROM ({COLLECT_MODELS_SQL})")

RULE_HIT_COUNTS_SQL = (
    f"SELECT r.rule_ord, r.Pattern, r.Model, "
    f"CAST(count(m.creative_path) AS BIGINT) AS creatives, CAST(count(f.creative_path) AS BIGINT) AS first_rule_creatives "
    f"FROM text_rules r LEFT JOIN ({MATCH_TEXT_RULES_SQL}) m ON m.rule_ord = r.rule_ord "
    f"LEFT JOIN ({FIRST_RULE_PER_MODEL_SQL}) f ON f.creative_path = m.creative_path AND f.rule_ord = m.rule_ord "
    f"GROUP BY r.rule_ord, r.Pattern, r.Model")

KEY_FROM_PATH_SQL = ("SELECT creative_path, regexp_replace(split_part(creative_path, '/', -1), '\\.txt\\z', '') AS HYBRIS_ID, "
                     "split_part(creative_path, '/', 1) AS market FROM creatives")

NORMALIZE_NEWLINES_SQL = "SELECT creative_path, regexp_replace(text, '\\r\\n?', chr(10), 'g') AS text FROM creatives"

_ATTACHED = (f"WITH nm AS MATERIALIZED (SELECT *, {_PATH} AS creative_path FROM ({TAG_BY_NAME_SQL})), "
             f"sel AS MATERIALIZED (SELECT creative_path FROM nm WHERE Channel = 'EMAIL' AND date > DATE '2024-12-10'), "
             f"tx AS MATERIALIZED (SELECT cv.creative_path, cv.text FROM creatives cv SEMI JOIN sel "
             f"ON cv.creative_path = sel.creative_path), "
             f"tg AS MATERIALIZED ({_tag_lists(_matches('SELECT * FROM tx'))}) "
             f"SELECT nm.*, tg.models[1] AS Main_Model, tg.models AS text_models "
             f"FROM nm LEFT JOIN tg ON tg.creative_path = nm.creative_path")

ATTACH_TEXT_TAGS_SQL = (f"SELECT HYBRIS_ID, Model, PPC, creative_path, Main_Model, array_to_string(text_models, ',') AS All_Models "
                        f"FROM ({_ATTACHED})")

_REMAINING = "CASE WHEN len(list_filter(text_models, lambda x: x <> Model)) > 0 THEN list_filter(text_models, lambda x: x <> Model) END"

def _reconciled(attached: str) -> str:
    return (
        f"SELECT *, "
        f"CASE WHEN Model IS NULL THEN text_models[1] WHEN PPC = 1 THEN ({_REMAINING})[1] ELSE Model END AS final_model, "
        f"CASE WHEN Model IS NULL THEN text_models WHEN PPC = 1 THEN {_REMAINING} "
        f"WHEN text_models IS NULL THEN [Model] WHEN contains(array_to_string(text_models, ','), Model) THEN text_models "
        f"ELSE list_prepend(Model, text_models) END AS final_models FROM ({attached})")


_RECONCILED = _reconciled(_ATTACHED)

RECONCILE_TAGS_SQL = (f"SELECT HYBRIS_ID, final_model AS Model, Main_Model, array_to_string(final_models, ',') AS All_Models "
                      f"FROM ({_RECONCILED})")

TAG_CAMPAIGNS_SQL = ("SELECT " + ", ".join([*schema.REPORT_COLUMNS, "HYBRIS_ID", "date", "Test", "PPC"])
                     + f", final_model AS Model, creative_path, Main_Model, array_to_string(final_models, ',') AS All_Models "
                       f"FROM ({_RECONCILED})")

UNTAGGED_CAMPAIGNS_SQL = (f"SELECT HYBRIS_ID, Campaign, Market_Area, Channel, PPC, date FROM ({TAG_CAMPAIGNS_SQL}) "
                          f"WHERE Model IS NULL")

TAG_DISAGREEMENTS_SQL = (f"SELECT HYBRIS_ID, Model AS name_model, Main_Model AS text_model, "
                         f"array_to_string(text_models, ',') AS All_Models FROM ({_ATTACHED}) "
                         f"WHERE PPC = 0 AND Model IS NOT NULL AND Main_Model IS NOT NULL AND Model <> Main_Model")

HUB_EXPORT_SQL = f"SELECT {', '.join(schema.HUB_COLUMNS)} FROM ({TAG_CAMPAIGNS_SQL})"

_DETAIL_KEPT = [c for c in [*schema.REPORT_COLUMNS, "HYBRIS_ID", "date", "Test", "PPC", "Model"]
                if c not in schema.DETAIL_DROPPED]

DETAIL_EXPORT_SQL = (f"SELECT {', '.join(_DETAIL_KEPT)}, 'bo_report' AS source, CAST(0 AS BIGINT) AS Clicked_Non_Unique "
                     f"FROM ({TAG_CAMPAIGNS_SQL})")

EXPORT_CAMPAIGNS_SQL = DETAIL_EXPORT_SQL


def _explode(src: str, models: str) -> str:
    return (f"SELECT HYBRIS_ID, Model FROM (SELECT HYBRIS_ID, unnest(string_split({models}, ',')) AS Model FROM ({src})) "
            f"WHERE Model <> ''")


BRIDGE_EXPORT_SQL = _explode(TAG_CAMPAIGNS_SQL, "All_Models")

_TAGGED_COLUMNS = [*schema.REPORT_COLUMNS, "HYBRIS_ID", "date", "Test", "PPC", "Model", "creative_path", "Main_Model",
                   "All_Models"]
WRITE_REVIEW_SQL = ("SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _TAGGED_COLUMNS)
                    + f" FROM ({TAG_CAMPAIGNS_SQL})")

_LATEST_REVIEW = "SELECT HYBRIS_ID, arg_max_null({v}, sheet_row) AS {v} FROM review_sheet GROUP BY HYBRIS_ID"


def _overlay(export: str, columns: list[str]) -> str:
    cols = ", ".join("CASE WHEN r.HYBRIS_ID IS NOT NULL THEN nullif(r.Model, '') ELSE e.Model END AS Model"
                     if c == "Model" else f"e.{c}" for c in columns)
    return (f"SELECT {cols} FROM ({export}) e LEFT JOIN ({_LATEST_REVIEW.format(v='Model')}) r "
            f"ON e.HYBRIS_ID = r.HYBRIS_ID")


OVERLAY_REVIEWED_MODEL_SQL = _overlay("SELECT DISTINCT * FROM staged_campaigns", schema.DETAIL_TABLE_COLUMNS)

REBUILD_BRIDGE_FROM_REVIEW_SQL = _explode(_LATEST_REVIEW.format(v="All_Models"), "All_Models")

APPLY_REVIEW_SQL = _overlay(DETAIL_EXPORT_SQL, [*_DETAIL_KEPT, "source", "Clicked_Non_Unique"])

SELECT_FUNNEL_EVENTS_SQL = (f"SELECT gcdm_customer_id, campaign_id, ia_type, ia_date FROM interactions "
                            f"WHERE ia_type IN {_in_list(schema.FUNNEL_TYPES)}")

DISTINCT_INTERACTIONS_SQL = "SELECT DISTINCT gcdm_customer_id, campaign_id, ia_type, ia_date FROM interactions"

SELECT_LOOKBACK_SQL = "SELECT HYBRIS_ID, Channel, date FROM campaign_detail WHERE date >= DATE '2024-09-01'"

JOIN_INTERACTIONS_SQL = (f"SELECT c.HYBRIS_ID, c.Channel, i.gcdm_customer_id, i.ia_type, i.ia_date "
                         f"FROM ({SELECT_LOOKBACK_SQL}) c JOIN (SELECT DISTINCT * FROM ({SELECT_FUNNEL_EVENTS_SQL})) i "
                         f"ON c.HYBRIS_ID = i.campaign_id")


def _distinct_count(alias: str, types: list[str]) -> str:
    return f"CAST(count(DISTINCT CASE WHEN ia_type IN {_in_list(types)} THEN gcdm_customer_id END) AS BIGINT) AS {alias}"


COUNT_UNIQUE_CUSTOMERS_SQL = (
    "SELECT HYBRIS_ID, Channel, "
    + ", ".join(_distinct_count(s, t) for s, t in schema.FUNNEL_STAGES.items())
    + f", CAST(count(CASE WHEN ia_type IN {_in_list(schema.CLICK_TYPES)} THEN gcdm_customer_id END) AS BIGINT) "
      f"AS Clicked_Non_Unique FROM ({JOIN_INTERACTIONS_SQL}) GROUP BY HYBRIS_ID, Channel")

CAMPAIGN_FUNNEL_SQL = (
    "SELECT HYBRIS_ID, Channel, Targeted_Sent, Delivery_Success, Opened_Displayed, Clicked, Clicked_Non_Unique, "
    "CASE WHEN Channel = 'EMAIL' THEN bounced ELSE Targeted_Sent - Delivery_Success END AS Delivery_Failed, "
    "CASE WHEN Channel = 'EMAIL' THEN NULL WHEN Targeted_Sent = push_outbound THEN 'PUSH_OUTBOUND' "
    "WHEN Targeted_Sent > push_outbound THEN 'PUSH_OUTBOUND + PUSH_DELIVERED' END AS push_targeted_sent_event "
    f"FROM ({COUNT_UNIQUE_CUSTOMERS_SQL})")

FUNNEL_FROM_STREAM_SQL = CAMPAIGN_FUNNEL_SQL

_PERF_OUT = ["Targeted_Sent", "Delivery_Success", "Opened_Displayed", "Clicked", "Clicked_Non_Unique", "Delivery_Failed",
             "push_targeted_sent_event"]

MERGE_PERFORMANCE_SQL = (
    f"SELECT p.* FROM campaign_performance p WHERE NOT EXISTS "
    f"(SELECT 1 FROM ({CAMPAIGN_FUNNEL_SQL}) f WHERE f.HYBRIS_ID = p.HYBRIS_ID) "
    f"UNION ALL SELECT HYBRIS_ID, {', '.join(_PERF_OUT)} FROM ({CAMPAIGN_FUNNEL_SQL})")

REFRESH_PERFORMANCE_SQL = MERGE_PERFORMANCE_SQL


def _write_back(performance: str) -> str:
    cols = []
    for c in schema.DETAIL_TABLE_COLUMNS:
        if c in _PERF_OUT[:-1]:
            cols.append(f"CASE WHEN p.HYBRIS_ID IS NOT NULL THEN p.{c} ELSE d.{c} END AS {c}")
        elif c == "source":
            cols.append("CASE WHEN p.HYBRIS_ID IS NOT NULL THEN 'interactions' ELSE d.source END AS source")
        else:
            cols.append(f"d.{c}")
    return f"SELECT {', '.join(cols)} FROM campaign_detail d LEFT JOIN ({performance}) p ON d.HYBRIS_ID = p.HYBRIS_ID"


WRITE_BACK_PERFORMANCE_SQL = _write_back("SELECT * FROM campaign_performance")

PURGE_TEMPORARY_SQL = "SELECT * FROM campaign_detail WHERE source IS DISTINCT FROM 'temporary'"


def _upsert(target: str, batch: str, columns: list[str], updates: dict[str, str]) -> str:
    cols = ", ".join(f"CASE WHEN b.HYBRIS_ID IS NOT NULL THEN b.{updates[c]} ELSE t.{c} END AS {c}" if c in updates
                     else f"t.{c}" for c in columns)
    inserted = ", ".join(
        f"b.{updates.get(c, c) if c in updates and updates[c] != c else c} AS {c}" for c in columns)
    return (f"SELECT {cols} FROM ({target}) t LEFT JOIN ({batch}) b ON t.HYBRIS_ID = b.HYBRIS_ID "
            f"UNION ALL SELECT {inserted} FROM ({batch}) b "
            f"WHERE NOT EXISTS (SELECT 1 FROM ({target}) t WHERE t.HYBRIS_ID = b.HYBRIS_ID)")


MERGE_DETAIL_SQL = _upsert(PURGE_TEMPORARY_SQL, "SELECT DISTINCT * FROM staged_campaigns", schema.DETAIL_TABLE_COLUMNS,
                           {c: c for c in ("date", "Executed_Date", "Campaign_End", "Email_Title")})

PUBLISH_DETAIL_SQL = MERGE_DETAIL_SQL

MERGE_BRIDGE_SQL = ("SELECT HYBRIS_ID, Model FROM campaign_models UNION ALL SELECT s.HYBRIS_ID, s.Model FROM staged_models s "
                    "WHERE NOT EXISTS (SELECT 1 FROM campaign_models m WHERE m.HYBRIS_ID = s.HYBRIS_ID)")

PUBLISH_MODELS_SQL = MERGE_BRIDGE_SQL

DISTINCT_BATCH_SQL = f"SELECT DISTINCT {', '.join(schema.HUB_COLUMNS)} FROM staged_campaigns"

_HUB_UPDATES = {c: c for c in ("date", "Executed_Date", "Campaign_End", "Targeted_Sent", "Opened_Displayed", "Clicked",
                               "Unsubscription")}
_HUB_UPDATES["Delivered"] = "Delivery_Success"


def _merge_hub(batch_source: str) -> str:
    return _upsert("SELECT * FROM campaign_hub", f"SELECT DISTINCT {', '.join(schema.HUB_COLUMNS)} FROM ({batch_source})",
                   schema.HUB_TABLE_COLUMNS, _HUB_UPDATES)


MERGE_HUB_SQL = _merge_hub("SELECT * FROM staged_campaigns")

PUBLISH_HUB_SQL = MERGE_HUB_SQL

SNAPSHOT_CAMPAIGNS_SQL = f"SELECT *, '{schema.SNAPSHOT_DATE}' AS snapshot_date FROM campaign_hub"

PUBLISH_CAMPAIGNS_SQL = f"SELECT *, '{schema.SNAPSHOT_DATE}' AS snapshot_date FROM ({MERGE_HUB_SQL})"

DAILY_CAMPAIGN_RUN_SQL = (f"WITH daily_batch AS MATERIALIZED ({DETAIL_EXPORT_SQL}) "
                          f"SELECT *, '{schema.SNAPSHOT_DATE}' AS snapshot_date "
                          f"FROM ({_merge_hub('SELECT * FROM daily_batch')})")

STAGE_BATCH_SQL = "SELECT * FROM staged_campaigns UNION ALL SELECT * FROM staged_campaigns"

MODEL_FUNNEL_ROLLUP_SQL = (
    "SELECT m.Model, CAST(count(*) AS BIGINT) AS campaigns, "
    + ", ".join(f"CAST(sum(p.{c}) AS BIGINT) AS {c}" for c in _PERF_OUT[:-1])
    + " FROM (SELECT DISTINCT HYBRIS_ID, Model FROM campaign_models) m JOIN campaign_performance p "
      "ON m.HYBRIS_ID = p.HYBRIS_ID GROUP BY m.Model")

_REVIEWED = f"nullif(r.Model, '')"
REVIEW_CHANGES_SQL = (
    f"SELECT e.HYBRIS_ID, e.Model AS model_before, {_REVIEWED} AS model_after, "
    f"CASE WHEN {_REVIEWED} IS NULL THEN 'cleared' WHEN coalesce(e.Model, '') = '' THEN 'set' "
    f"ELSE 'changed' END AS change "
    f"FROM (SELECT DISTINCT HYBRIS_ID, Model FROM staged_campaigns) e "
    f"JOIN ({_LATEST_REVIEW.format(v='Model')}) r ON e.HYBRIS_ID = r.HYBRIS_ID "
    f"WHERE e.Model IS DISTINCT FROM {_REVIEWED}")


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / {den} END"


ENGAGEMENT_RATES_SQL = (
    f"SELECT HYBRIS_ID, {_rate('Delivery_Success', 'Targeted_Sent')} AS delivery_rate, "
    f"{_rate('Opened_Displayed', 'Delivery_Success')} AS open_rate, "
    f"{_rate('Clicked', 'Opened_Displayed')} AS click_to_open_rate, "
    f"{_rate('Clicked_Non_Unique', 'Clicked')} AS clicks_per_clicker FROM campaign_performance")

_HUB_COUNTERS = ["Targeted_Sent", "Delivered", "Opened_Displayed", "Clicked", "Unsubscription"]
MARKET_CHANNEL_ROLLUP_SQL = (
    "SELECT Market_Area, Channel, month, campaigns, " + ", ".join(_HUB_COUNTERS) + ", "
    f"{_rate('Delivered', 'Targeted_Sent')} AS delivery_rate, {_rate('Opened_Displayed', 'Delivered')} AS open_rate, "
    f"{_rate('Clicked', 'Opened_Displayed')} AS click_to_open_rate, "
    f"{_rate('Unsubscription', 'Delivered')} AS unsubscribe_rate FROM ("
    "SELECT Market_Area, Channel, CAST(date_trunc('month', date) AS DATE) AS month, "
    "CAST(count(*) AS BIGINT) AS campaigns, "
    + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _HUB_COUNTERS)
    + " FROM campaign_hub GROUP BY ALL)")

LATE_INTERACTIONS_SQL = (
    "SELECT HYBRIS_ID, date, funnel_rows, rows_before_date, max_lag_days, rows_after_window, "
    "CAST(rows_after_window AS DOUBLE) / funnel_rows AS share_after_window FROM ("
    "SELECT c.HYBRIS_ID, c.date, CAST(count(*) AS BIGINT) AS funnel_rows, "
    "CAST(count(*) FILTER (WHERE i.ia_date < c.date) AS BIGINT) AS rows_before_date, "
    "CAST(max(i.ia_date - c.date) AS INTEGER) AS max_lag_days, "
    f"CAST(count(*) FILTER (WHERE i.ia_date > c.date + INTERVAL {schema.LOOKBACK_MONTHS} MONTH) AS BIGINT) "
    "AS rows_after_window "
    "FROM (SELECT HYBRIS_ID, min(date) AS date FROM campaign_detail WHERE date IS NOT NULL GROUP BY HYBRIS_ID) c "
    f"JOIN interactions i ON i.campaign_id = c.HYBRIS_ID WHERE i.ia_type IN {_in_list(schema.FUNNEL_TYPES)} "
    "GROUP BY c.HYBRIS_ID, c.date)")

READ_REPORT_SQL = ("SELECT report_file, row_number() OVER (PARTITION BY report_file ORDER BY line_no) AS row_ord, "
                   + ", ".join(schema.RAW_REPORT_COLUMNS) + " FROM campaign_report")

READ_RULES_SQL = ("SELECT 'name' AS kind, rule_ord, Pattern, Model FROM name_rules "
                  "UNION ALL SELECT 'text' AS kind, rule_ord, Pattern, Model FROM text_rules")

READ_CREATIVES_SQL = "SELECT creative_path, text FROM creatives WHERE text <> ''"

READ_REVIEW_SQL = "SELECT * FROM review_sheet"

TAG_CREATIVES_STREAM_SQL = TAG_TEXTS_SQL

_LATER_BATCH = (DETAIL_EXPORT_SQL.replace("campaign_report", "later_report").replace("creatives", "all_creatives")
                .replace("DATE '2024-12-10'", "DATE '2024-12-26'"))
# lower() of DuckDB has no two-character results, so the dotted capital I is spelled out.
CATCH_UP_RUNS_SQL = (
    f"WITH daily_batch AS MATERIALIZED ({DETAIL_EXPORT_SQL}), "
    f"first_hub AS MATERIALIZED ({_merge_hub('SELECT * FROM daily_batch')}), "
    f"all_creatives AS MATERIALIZED (SELECT creative_path, replace(text, 'İ', 'i' || chr(775)) AS text FROM "
    f"(SELECT * FROM later_creatives UNION ALL SELECT * FROM creatives c WHERE NOT EXISTS "
    f"(SELECT 1 FROM later_creatives l WHERE l.creative_path = c.creative_path))), "
    f"later_batch AS MATERIALIZED ({_LATER_BATCH}) "
    f"SELECT *, '{schema.SNAPSHOT_DATE}' AS snapshot_date FROM first_hub UNION ALL "
    f"SELECT *, '{schema.NEXT_SNAPSHOT_DATE}' FROM ({_merge_hub('SELECT * FROM later_batch').replace('campaign_hub', 'first_hub')})")

_DIFFERS = ("CASE WHEN d.n > 0 AND h.n > 0 THEN EXISTS ((SELECT {c} FROM campaign_detail x WHERE x.HYBRIS_ID = k.HYBRIS_ID EXCEPT "
            "SELECT {c} FROM campaign_hub y WHERE y.HYBRIS_ID = k.HYBRIS_ID) UNION ALL (SELECT {c} FROM campaign_hub y "
            "WHERE y.HYBRIS_ID = k.HYBRIS_ID EXCEPT SELECT {c} FROM campaign_detail x WHERE x.HYBRIS_ID = k.HYBRIS_ID)) END")
_PUBLISHED = {"d": "campaign_detail", "h": "campaign_hub", "m": "campaign_models", "p": "campaign_performance"}
CHECK_PUBLISHED_TABLES_SQL = (
    "SELECT * FROM (SELECT k.HYBRIS_ID, coalesce(d.n, 0) AS detail_rows, coalesce(h.n, 0) AS hub_rows, coalesce(m.n, 0) AS model_rows, "
    f"coalesce(p.n, 0) AS performance_rows, {_DIFFERS.format(c='date')} AS date_differs, {_DIFFERS.format(c='Model')} AS model_differs "
    "FROM (" + " UNION ".join(f"SELECT HYBRIS_ID FROM {t}" for t in _PUBLISHED.values()) + ") k "
    + " ".join(f"LEFT JOIN (SELECT HYBRIS_ID, count(*) AS n FROM {t} GROUP BY 1) {a} ON {a}.HYBRIS_ID = k.HYBRIS_ID"
               for a, t in _PUBLISHED.items())
    + ") WHERE detail_rows <> 1 OR hub_rows <> 1 OR date_differs OR model_differs")

_RETAGGED = (f"WITH pub AS (SELECT HYBRIS_ID, Model AS published_model, coalesce(Campaign, '') AS Campaign, Product, {_PPC} AS PPC, "
             f"CASE WHEN Channel = 'EMAIL' THEN {_PATH} END AS creative_path FROM campaign_detail), "
             f"nm AS MATERIALIZED (SELECT pub.*, nr.Model FROM pub LEFT JOIN ({RESOLVE_NAME_RULES_SQL}) nr ON {_NAME_SLICE} = nr.pattern), "
             f"tx AS MATERIALIZED (SELECT cv.* FROM creatives cv SEMI JOIN nm ON cv.creative_path = nm.creative_path), "
             f"tg AS MATERIALIZED ({_tag_lists(_matches('SELECT * FROM tx'))}) "
             f"SELECT nm.*, tg.models AS text_models FROM nm LEFT JOIN tg ON tg.creative_path = nm.creative_path")
RETAG_PUBLISHED_SQL = (f"SELECT HYBRIS_ID, published_model, final_model AS Model, array_to_string(final_models, ',') AS All_Models, "
                       f"final_model IS DISTINCT FROM published_model AS changed FROM ({_reconciled(_RETAGGED)})")

CUSTOMER_INTERESTS_SQL = (
    "SELECT gcdm_customer_id, Model, count(*) AS clicks, count(DISTINCT campaign_id) AS campaigns, max(ia_date) AS last_click "
    f"FROM (SELECT DISTINCT * FROM interactions WHERE ia_type IN {_in_list(schema.CLICK_TYPES)} AND gcdm_customer_id IS NOT NULL) "
    "JOIN (SELECT DISTINCT HYBRIS_ID, Model FROM campaign_models) ON campaign_id = HYBRIS_ID GROUP BY 1, 2")

MODEL_AUDIENCE_SQL = (
    "SELECT Model, count(DISTINCT HYBRIS_ID) AS campaigns, "
    + ", ".join(f"count(DISTINCT gcdm_customer_id) FILTER (ia_type IN {_in_list(schema.FUNNEL_STAGES[s])}) AS {s}"
                for s in ("Targeted_Sent", "Delivery_Success", "Opened_Displayed", "Clicked"))
    + " FROM campaign_models LEFT JOIN interactions ON campaign_id = HYBRIS_ID GROUP BY Model")

_DELIVERED = (f"SELECT DISTINCT campaign_id, gcdm_customer_id, ia_date FROM interactions "
              f"WHERE ia_type IN {_in_list(schema.FUNNEL_STAGES['Delivery_Success'])} AND gcdm_customer_id IS NOT NULL")

AUDIENCE_OVERLAP_SQL = (
    f"WITH reached AS MATERIALIZED (SELECT DISTINCT Model, gcdm_customer_id FROM campaign_models JOIN ({_DELIVERED}) ON campaign_id = HYBRIS_ID), "
    "sizes AS (SELECT Model, count(*) AS n FROM reached GROUP BY 1) "
    "SELECT a.Model AS model_a, b.Model AS model_b, any_value(x.n) AS audience_a, any_value(y.n) AS audience_b, count(*) AS shared, "
    "count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS overlap FROM reached a JOIN reached b ON a.gcdm_customer_id = b.gcdm_customer_id AND a.Model < b.Model "
    "JOIN sizes x ON x.Model = a.Model JOIN sizes y ON y.Model = b.Model GROUP BY 1, 2")


def _steps(stage: str) -> str:
    return f"SELECT DISTINCT campaign_id AS c, gcdm_customer_id AS u, ia_date AS day FROM interactions WHERE ia_type IN {_in_list(schema.FUNNEL_STAGES[stage])}"


CUSTOMER_JOURNEYS_SQL = (
    f"WITH d AS (SELECT campaign_id AS c, gcdm_customer_id AS u, ia_date AS day FROM ({_DELIVERED})), o AS ({_steps('Opened_Displayed')}), k AS ({_steps('Clicked')}), "
    "opened AS (SELECT DISTINCT c, u FROM d JOIN o USING (c, u) WHERE o.day - d.day BETWEEN 0 AND 7), "
    "soon AS (SELECT DISTINCT c, u FROM d JOIN k USING (c, u) WHERE k.day - d.day BETWEEN 0 AND 7), "
    "whole AS (SELECT c, u, min(k.day - d.day) AS days FROM d JOIN o USING (c, u) JOIN k USING (c, u) "
    "WHERE o.day >= d.day AND k.day >= o.day AND k.day - d.day <= 7 GROUP BY 1, 2) "
    "SELECT d.c AS campaign_id, count(*) AS delivered, count(opened.u) AS opened, count(whole.u) AS clicked, "
    "count(CASE WHEN whole.u IS NULL THEN soon.u END) AS clicked_unopened, avg(days) AS days_to_click FROM (SELECT DISTINCT c, u FROM d) d "
    "LEFT JOIN opened USING (c, u) LEFT JOIN soon USING (c, u) LEFT JOIN whole USING (c, u) GROUP BY 1")

CONTACT_PRESSURE_SQL = (
    f"WITH d AS MATERIALIZED ({_DELIVERED}) SELECT a.gcdm_customer_id, a.campaign_id, a.ia_date, count(DISTINCT b.campaign_id) AS recent_campaigns "
    "FROM d a LEFT JOIN d b ON b.gcdm_customer_id = a.gcdm_customer_id AND b.campaign_id <> a.campaign_id AND a.ia_date - b.ia_date BETWEEN 1 AND 7 GROUP BY 1, 2, 3")

_OWNED = (f"SELECT DISTINCT gcdm_customer_id, Model FROM ({_DELIVERED}) JOIN (SELECT HYBRIS_ID, nr.Model FROM "
          f"(SELECT HYBRIS_ID, coalesce(Campaign, '') AS Campaign, Product, Marketing_event, Marketing_type FROM campaign_detail) "
          f"JOIN ({RESOLVE_NAME_RULES_SQL}) nr ON {_NAME_SLICE} = nr.pattern WHERE {_PPC} = 1) ON HYBRIS_ID = campaign_id")
NEXT_AUDIENCE_SQL = (
    "SELECT gcdm_customer_id, Model, clicks, last_click, "
    "row_number() OVER (PARTITION BY Model ORDER BY last_click DESC, clicks DESC, gcdm_customer_id) AS priority "
    f"FROM ({CUSTOMER_INTERESTS_SQL}) i WHERE NOT EXISTS (SELECT 1 FROM ({_OWNED}) w WHERE w.gcdm_customer_id = i.gcdm_customer_id AND w.Model = i.Model) "
    "AND NOT EXISTS (SELECT 1 FROM interactions x WHERE x.gcdm_customer_id = i.gcdm_customer_id AND x.ia_type IN ('EMAIL_UNSUBSCRIBE', 'EMAIL_SPAM'))")


def _gain(alias: str, types: list[str]) -> str:
    listed = _in_list(types)
    return (f"count(DISTINCT CASE WHEN new_type IN {listed} THEN gcdm_customer_id END) - "
            f"count(DISTINCT CASE WHEN new_id = campaign_id AND ia_type IN {listed} THEN gcdm_customer_id END) AS {alias}")


MEND_INTERACTIONS_SQL = (
    "SELECT new_id AS HYBRIS_ID, count(*) FILTER (WHERE new_id <> campaign_id OR new_type <> ia_type) AS mended_rows, "
    + ", ".join(_gain(a, schema.FUNNEL_STAGES[s]) for a, s in [("more_targeted", "Targeted_Sent"), ("more_delivered", "Delivery_Success"),
                                                                 ("more_opened", "Opened_Displayed"), ("more_clicked", "Clicked")])
    + " FROM (SELECT *, CASE WHEN campaign_id NOT IN (SELECT HYBRIS_ID FROM campaign_detail) AND '0000' || campaign_id IN (SELECT HYBRIS_ID FROM campaign_detail) "
      "THEN '0000' || campaign_id ELSE campaign_id END AS new_id, "
      f"CASE WHEN upper(ia_type) IN {_in_list(schema.FUNNEL_TYPES)} THEN upper(ia_type) ELSE ia_type END AS new_type FROM interactions) "
      "WHERE new_id IN (SELECT HYBRIS_ID FROM campaign_detail) GROUP BY 1 HAVING mended_rows > 0")

# The funnel of every day, from all joined rows up to that day.
FUNNEL_BY_DAY_SQL = (
    f"WITH joined AS MATERIALIZED ({JOIN_INTERACTIONS_SQL}), upto AS (SELECT d.HYBRIS_ID, d.Channel, d.day, j.gcdm_customer_id, j.ia_type "
    "FROM (SELECT DISTINCT HYBRIS_ID, Channel, ia_date AS day FROM joined) d JOIN joined j "
    "ON j.HYBRIS_ID = d.HYBRIS_ID AND j.Channel IS NOT DISTINCT FROM d.Channel AND j.ia_date <= d.day) "
    + CAMPAIGN_FUNNEL_SQL.replace(f"({JOIN_INTERACTIONS_SQL})", "upto").replace("HYBRIS_ID, Channel", "HYBRIS_ID, Channel, day AS ia_date", 1)
    .replace("(SELECT HYBRIS_ID, Channel, ", "(SELECT HYBRIS_ID, Channel, day, ").replace("GROUP BY HYBRIS_ID, Channel", "GROUP BY HYBRIS_ID, Channel, day"))

_HUB_ROW = ", ".join(schema.HUB_TABLE_COLUMNS)
HUB_HISTORY_SQL = (
    f"WITH runs AS MATERIALIZED ({CATCH_UP_RUNS_SQL}), "
    f"states AS (SELECT 0 AS state, {_HUB_ROW} FROM campaign_hub UNION ALL SELECT 1 + (snapshot_date = '{schema.NEXT_SNAPSHOT_DATE}')::INT, {_HUB_ROW} FROM runs), "
    f"counted AS (SELECT {_HUB_ROW}, [count(*) FILTER (WHERE state = 0), count(*) FILTER (WHERE state = 1), count(*) FILTER (WHERE state = 2)] AS n FROM states GROUP BY ALL), "
    "stretches AS (SELECT *, unnest([0, 1, 2]) AS s FROM counted) "
    f"SELECT {_HUB_ROW}, n[s + 1] AS copies, [NULL, '{schema.SNAPSHOT_DATE}', '{schema.NEXT_SNAPSHOT_DATE}'][s + 1] AS valid_from, "
    f"CASE WHEN s = 0 AND n[2] <> n[1] THEN '{schema.SNAPSHOT_DATE}' WHEN s < 2 AND n[3] <> n[s + 1] THEN '{schema.NEXT_SNAPSHOT_DATE}' END AS valid_to "
    "FROM stretches WHERE n[s + 1] > 0 AND (s = 0 OR n[s] <> n[s + 1])")

# Job name -> statement of its result.
EXPECTED_SQL = {
    "sanitize_columns": SANITIZE_COLUMNS_SQL,
    "recode_market": RECODE_MARKET_SQL,
    "strip_float_suffix": STRIP_FLOAT_SUFFIX_SQL,
    "parse_counters": PARSE_COUNTERS_SQL,
    "campaign_key": CAMPAIGN_KEY_SQL,
    "parse_executed_date": PARSE_EXECUTED_DATE_SQL,
    "mask_title_placeholder": MASK_TITLE_PLACEHOLDER_SQL,
    "strip_qc_marker": STRIP_QC_MARKER_SQL,
    "drop_test_campaigns": DROP_TEST_CAMPAIGNS_SQL,
    "flag_post_purchase": FLAG_POST_PURCHASE_SQL,
    "override_event": OVERRIDE_EVENT_SQL,
    "keep_last": KEEP_LAST_SQL,
    "clean_report": CLEAN_REPORT_SQL,
    "name_slice": NAME_SLICE_SQL,
    "resolve_name_rules": RESOLVE_NAME_RULES_SQL,
    "lookup_name_model": LOOKUP_NAME_MODEL_SQL,
    "tag_by_name": TAG_BY_NAME_SQL,
    "unmatched_name_slices": UNMATCHED_NAME_SLICES_SQL,
    "creative_path": CREATIVE_PATH_SQL,
    "select_recent_emails": SELECT_RECENT_EMAILS_SQL,
    "attach_creatives": ATTACH_CREATIVES_SQL,
    "missing_creatives": MISSING_CREATIVES_SQL,
    "match_text_rules": MATCH_TEXT_RULES_SQL,
    "rule_position": RULE_POSITION_SQL,
    "first_rule_per_model": FIRST_RULE_PER_MODEL_SQL,
    "collect_models": COLLECT_MODELS_SQL,
    "tag_texts": TAG_TEXTS_SQL,
    "rule_hit_counts": RULE_HIT_COUNTS_SQL,
    "key_from_path": KEY_FROM_PATH_SQL,
    "normalize_newlines": NORMALIZE_NEWLINES_SQL,
    "attach_text_tags": ATTACH_TEXT_TAGS_SQL,
    "reconcile_tags": RECONCILE_TAGS_SQL,
    "tag_campaigns": TAG_CAMPAIGNS_SQL,
    "untagged_campaigns": UNTAGGED_CAMPAIGNS_SQL,
    "tag_disagreements": TAG_DISAGREEMENTS_SQL,
    "hub_export": HUB_EXPORT_SQL,
    "detail_export": DETAIL_EXPORT_SQL,
    "bridge_export": BRIDGE_EXPORT_SQL,
    "export_campaigns": EXPORT_CAMPAIGNS_SQL,
    "write_review": WRITE_REVIEW_SQL,
    "overlay_reviewed_model": OVERLAY_REVIEWED_MODEL_SQL,
    "rebuild_bridge_from_review": REBUILD_BRIDGE_FROM_REVIEW_SQL,
    "apply_review": APPLY_REVIEW_SQL,
    "select_funnel_events": SELECT_FUNNEL_EVENTS_SQL,
    "distinct_interactions": DISTINCT_INTERACTIONS_SQL,
    "select_lookback": SELECT_LOOKBACK_SQL,
    "join_interactions": JOIN_INTERACTIONS_SQL,
    "count_unique_customers": COUNT_UNIQUE_CUSTOMERS_SQL,
    "campaign_funnel": CAMPAIGN_FUNNEL_SQL,
    "merge_performance": MERGE_PERFORMANCE_SQL,
    "write_back_performance": WRITE_BACK_PERFORMANCE_SQL,
    "refresh_performance": REFRESH_PERFORMANCE_SQL,
    "purge_temporary": PURGE_TEMPORARY_SQL,
    "merge_detail": MERGE_DETAIL_SQL,
    "publish_detail": PUBLISH_DETAIL_SQL,
    "merge_bridge": MERGE_BRIDGE_SQL,
    "publish_models": PUBLISH_MODELS_SQL,
    "distinct_batch": DISTINCT_BATCH_SQL,
    "merge_hub": MERGE_HUB_SQL,
    "publish_hub": PUBLISH_HUB_SQL,
    "snapshot_campaigns": SNAPSHOT_CAMPAIGNS_SQL,
    "publish_campaigns": PUBLISH_CAMPAIGNS_SQL,
    "daily_campaign_run": DAILY_CAMPAIGN_RUN_SQL,
    "stage_batch": STAGE_BATCH_SQL,
    "model_funnel_rollup": MODEL_FUNNEL_ROLLUP_SQL,
    "review_changes": REVIEW_CHANGES_SQL,
    "engagement_rates": ENGAGEMENT_RATES_SQL,
    "market_channel_rollup": MARKET_CHANNEL_ROLLUP_SQL,
    "late_interactions": LATE_INTERACTIONS_SQL,
    "catch_up_runs": CATCH_UP_RUNS_SQL,
    "check_published_tables": CHECK_PUBLISHED_TABLES_SQL,
    "retag_published": RETAG_PUBLISHED_SQL,
    "customer_interests": CUSTOMER_INTERESTS_SQL,
    "model_audience": MODEL_AUDIENCE_SQL,
    "read_report": READ_REPORT_SQL,
    "read_rules": READ_RULES_SQL,
    "read_creatives": READ_CREATIVES_SQL,
    "read_review": READ_REVIEW_SQL,
    "tag_creatives_stream": TAG_CREATIVES_STREAM_SQL,
    "customer_journeys": CUSTOMER_JOURNEYS_SQL,
    "contact_pressure": CONTACT_PRESSURE_SQL,
    "next_audience": NEXT_AUDIENCE_SQL,
    "mend_interactions": MEND_INTERACTIONS_SQL,
    "funnel_by_day": FUNNEL_BY_DAY_SQL,
    "hub_history": HUB_HISTORY_SQL,
}
