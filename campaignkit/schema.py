"""Column names, keyword lists and code tables shared by the campaign jobs.

The values here are business rules of the campaign pipeline: the header of the
campaign summary report, the market code table, the keywords that mark test and
post-purchase campaigns, the export layouts and the interaction types that make
up the engagement funnel.
"""

from __future__ import annotations

import re

# Header of the campaign summary report, in file column order.
REPORT_HEADERS = [
    "Campaign Start",
    "Campaign End",
    "Executed Date",
    "Campaign Id",
    "Program ID",
    "Target Group ID",
    "Campaign",
    "Campaign Name(2)",
    "Product",
    "Campaign Category",
    "Category",
    "Market Area",
    "Channel",
    "Provider",
    "Email Title",
    "Marketing event",
    "Marketing type",
    "Targeted Sent",
    "Delivery Success",
    "Opened/Displayed",
    "Clicked",
    "Unsubscription",
    "Delivery Failed",
    "SMS Message Part",
    "Push execute",
]


def sanitize_name(header: str) -> str:
    """Column name for a report header: each run of characters other than
    letters, digits and '_' becomes one '_' and a trailing '_' is dropped, so
    'Opened/Displayed' gives 'Opened_Displayed' and 'Campaign Name(2)' gives
    'Campaign_Name_2'. Case is kept."""
    return re.sub(r"[^0-9A-Za-z_]+", "_", header).rstrip("_")


def raw_name(header: str) -> str:
    """Name of a report column as read from the files: the sanitized header,
    lower-cased."""
    return sanitize_name(header).lower()


REPORT_COLUMNS = [sanitize_name(h) for h in REPORT_HEADERS]
RAW_REPORT_COLUMNS = [raw_name(h) for h in REPORT_HEADERS]

DATE_TEXT_COLUMNS = ["Campaign_Start", "Campaign_End", "Executed_Date"]
ID_COLUMNS = ["Campaign_Id", "Program_ID", "Target_Group_ID"]
COUNTER_COLUMNS = [
    "Targeted_Sent",
    "Delivery_Success",
    "Opened_Displayed",
    "Clicked",
    "Unsubscription",
    "Delivery_Failed",
]

# Full market names of the report and their two-letter codes.
MARKET_CODES = {
    "AUSTRALIA": "AU",
    "THAILAND": "TH",
    "SINGAPORE": "SG",
    "INDONESIA": "ID",
    "MALAYSIA": "MY",
    "VIETNAM": "VN",
    "PHILIPPINES": "PH",
    "NEW ZEALAND": "NZ",
}

# Substrings of the lower-cased campaign name that mark a test send.
TEST_KEYWORDS = ["test", "dry"]

# Substrings of the lower-cased campaign name that mark a post-purchase campaign.
POST_PURCHASE_KEYWORDS = ["elife", "pplc", "ppx", "early", "onboard"]
POST_PURCHASE_EVENT = "On Boarding"
POST_PURCHASE_TYPE = "OnBoarding"

KEY = "HYBRIS_ID"
KEY_PREFIX = "0000"

# The 18 columns of the hub export, in order.
HUB_COLUMNS = [
    "Campaign_Start",
    "Campaign_End",
    "Executed_Date",
    "Campaign_Id",
    "Campaign",
    "Campaign_Category",
    "Category",
    "Market_Area",
    "Channel",
    "Provider",
    "Targeted_Sent",
    "Delivery_Success",
    "Opened_Displayed",
    "Clicked",
    "Unsubscription",
    "Model",
    "HYBRIS_ID",
    "date",
]

# Columns of a tagged campaign that the detail export leaves out.
DETAIL_DROPPED = [
    "Campaign_Name_2",
    "SMS_Message_Part",
    "Push_execute",
    "Test",
    "PPC",
    "Main_Model",
    "All_Models",
    "creative_path",
]

# Column order of the hub warehouse table; Delivered holds the export's
# Delivery_Success.
HUB_TABLE_COLUMNS = [
    "HYBRIS_ID",
    "Campaign_Start",
    "Campaign_End",
    "Executed_Date",
    "Campaign_Id",
    "Campaign",
    "Campaign_Category",
    "Category",
    "Market_Area",
    "Channel",
    "Provider",
    "Targeted_Sent",
    "Delivered",
    "Opened_Displayed",
    "Clicked",
    "Unsubscription",
    "Model",
    "date",
]

# Column order of the detail warehouse table.
DETAIL_TABLE_COLUMNS = [
    "HYBRIS_ID",
    "Campaign_Start",
    "Campaign_End",
    "Executed_Date",
    "Campaign_Id",
    "Program_ID",
    "Target_Group_ID",
    "Campaign",
    "Product",
    "Campaign_Category",
    "Category",
    "Market_Area",
    "Channel",
    "Provider",
    "Email_Title",
    "Marketing_event",
    "Marketing_type",
    "Targeted_Sent",
    "Delivery_Success",
    "Opened_Displayed",
    "Clicked",
    "Unsubscription",
    "Delivery_Failed",
    "date",
    "Model",
    "source",
    "Clicked_Non_Unique",
]

PERFORMANCE_COLUMNS = [
    "HYBRIS_ID",
    "Targeted_Sent",
    "Delivery_Success",
    "Opened_Displayed",
    "Clicked",
    "Clicked_Non_Unique",
    "Delivery_Failed",
    "push_targeted_sent_event",
]

# Interaction types of the engagement funnel.
FUNNEL_TYPES = [
    "EMAIL_OUTBOUND",
    "EMAIL_BOUNCE_SOFT",
    "EMAIL_BOUNCE_HARD",
    "PUSH_OUTBOUND",
    "PUSH_DELIVERED",
    "EMAIL_OPENED",
    "PUSH_DISPLAYED",
    "CLICK_THROUGH",
    "PUSH_CLICK",
]

# Funnel stage -> interaction types whose distinct customers it counts.
FUNNEL_STAGES = {
    "Targeted_Sent": [
        "EMAIL_OUTBOUND",
        "EMAIL_BOUNCE_SOFT",
        "EMAIL_BOUNCE_HARD",
        "PUSH_OUTBOUND",
        "PUSH_DELIVERED",
    ],
    "Delivery_Success": ["EMAIL_OUTBOUND", "PUSH_DELIVERED"],
    "Opened_Displayed": ["EMAIL_OPENED", "PUSH_DISPLAYED"],
    "Clicked": ["CLICK_THROUGH", "PUSH_CLICK"],
    "bounced": ["EMAIL_BOUNCE_SOFT", "EMAIL_BOUNCE_HARD"],
    "push_outbound": ["PUSH_OUTBOUND"],
}
CLICK_TYPES = ["CLICK_THROUGH", "PUSH_CLICK"]

# Labels saying which events make up a push campaign's targeted count.
PUSH_BASIS_OUTBOUND = "PUSH_OUTBOUND"
PUSH_BASIS_OUTBOUND_DELIVERED = "PUSH_OUTBOUND + PUSH_DELIVERED"

INTERACTION_COLUMNS = ["gcdm_customer_id", "campaign_id", "ia_type", "ia_date"]

# Run parameters of the daily job as scheduled for the 2024-12-31 report.
LAST_RUN = "2024-12-15"
OVERLAP_DAYS = 5
FUNNEL_AS_OF = "2025-01-01"
LOOKBACK_MONTHS = 4
SNAPSHOT_DATE = "20241231"

# The run after it, for the 2025-01-08 report.
NEXT_LAST_RUN = "2024-12-31"
NEXT_SNAPSHOT_DATE = "20250108"
