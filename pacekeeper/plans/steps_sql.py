"""DuckDB SQL equivalents of the intermediate pacing report and rule export steps."""

from pacekeeper.plans import geo_sql, reports_sql
from pacekeeper.plans.common_sql import (
    IS_CAMPAIGN_LEVEL,
    DATED_HITS,
    IN_MONTH,
    MANUFACTURERS,
    IS_MONITORED,
    NOT_EXCLUDED,
    nan_to_null,
)
from pacekeeper.plans.delivery_sql import CAMPAIGN_SESSION_COUNTS
from pacekeeper.plans.reports_sql import (
    REPORTABLE_FORECASTS,
    progress,
    report,
    with_custom_targets,
    session_counts,
)
from pacekeeper.plans.streams_sql import STREAM_GEO_RULES
from pacekeeper.plans.throttles_sql import CURRENT_THROTTLES

MONITOR_PROJECTION = f"SELECT {reports_sql.FORECAST_COLUMNS} FROM monitor_output"
_FORECASTS = f"({MONITOR_PROJECTION})"
_FORECASTS_WITH_CUSTOM_TARGETS = f"({with_custom_targets(MONITOR_PROJECTION)})"

PROJECTION_LEVEL_FILTER = f"""
SELECT * REPLACE (
    {nan_to_null("projected_engagements")} AS projected_engagements,
    {nan_to_null("projected_over_under_budget")} AS projected_over_under_budget,
    {nan_to_null("avg_target_per_month")} AS avg_target_per_month)
FROM monitor_output WHERE {IS_CAMPAIGN_LEVEL}
"""
SUBSCRIPTION_FLAG = (
    f"SELECT campaign, monitor_name, subscription_program FROM {_FORECASTS}"
)
PROJECTED_PCT = f"SELECT campaign, monitor_name, projected_pct FROM {_FORECASTS}"
DISTINCT_ROWS = (
    f"SELECT DISTINCT * FROM ({MONITOR_PROJECTION} WHERE {IS_CAMPAIGN_LEVEL})"
)
CAMPAIGNS_WITH_HITS = (
    f"FROM {_FORECASTS} WHERE campaign IN (SELECT campaign FROM campaign_hits)"
)
EXCLUDE_CAMPAIGNS = f"FROM {_FORECASTS} WHERE {NOT_EXCLUDED}"
TARGET_OVERRIDE = f"SELECT campaign, monitor_name, monthly_target FROM {_FORECASTS_WITH_CUSTOM_TARGETS}"
REPROJECT_CUSTOM_TARGET = f"SELECT campaign, monitor_name, projected_pct FROM {_FORECASTS_WITH_CUSTOM_TARGETS}"
CATEGORY_FILTER = f"FROM {_FORECASTS} WHERE category = 'Cardiology'"
CATEGORY_GROUP_FILTER = f"FROM {_FORECASTS} WHERE {reports_sql.IN_GROUP}"
MONITOR_SLICE = f"FROM {_FORECASTS} WHERE monitor_name = '10 bizhr, 5w avg'"
SORT_BY_CAMPAIGN = (
    f"FROM {_FORECASTS} ORDER BY campaign NULLS FIRST, monitor_name NULLS FIRST"
)

MONTH_BOUNDS = f"""
SELECT DISTINCT hit_date AS report_date, month_key * 100 + 1 AS first_datekey,
       strftime(last_day(hit_date), '%Y%m%d')::INTEGER AS last_datekey
FROM {DATED_HITS}
"""
MONTH_HITS = f"FROM campaign_hits WHERE {IN_MONTH}"
MONITORED_HITS = f"FROM campaign_hits WHERE {IS_MONITORED}"
LIFETIME_SESSIONS = (
    f"SELECT campaign, lifetime_sessions FROM ({CAMPAIGN_SESSION_COUNTS})"
)
MONTHLY_SESSIONS = f"""
SELECT campaign, monthly_sessions FROM ({CAMPAIGN_SESSION_COUNTS})
WHERE monthly_sessions IS NOT NULL
"""

CAMPAIGN_TARGETS = (
    f"SELECT campaign, contracted_total, monthly_target FROM ({REPORTABLE_FORECASTS})"
)
CONTRACT_MONTH_MERGE = f"""
SELECT DISTINCT campaign, a.contracted_total, b.monthly_target
FROM ({CAMPAIGN_TARGETS}) a JOIN ({CAMPAIGN_TARGETS}) b USING (campaign)
"""
ATTACH_DELIVERY = f"""
FROM ({CONTRACT_MONTH_MERGE}) LEFT JOIN ({session_counts("campaign_hits")}) USING (campaign)
"""
CONTRACT_PCT = f"""
SELECT DISTINCT campaign, contracted_total, lifetime_sessions,
       {progress("lifetime_sessions", "contracted_total")} AS contract_pct
FROM ({ATTACH_DELIVERY})
"""
MTD_PCT = f"""
SELECT DISTINCT campaign, monthly_target, monthly_sessions,
       {progress("monthly_sessions", "monthly_target")} AS mtd_pct
FROM ({ATTACH_DELIVERY})
"""
SORT_BY_COMPLETION = f"{CONTRACT_PCT} ORDER BY contract_pct DESC NULLS LAST, campaign"
ATTACH_PROGRESS = f"{report()} FROM paired"

COERCE_NUMERIC = f"SELECT DISTINCT datediff, datediff_value FROM ({CURRENT_THROTTLES})"
PROPOSE_DATEDIFF = f"""{report()}
SELECT campaign, datediff_value, projected_pct, raw_proposal FROM proposals
"""
RESTRICT_DATEDIFF = f"""{report()}
SELECT campaign, mtd_pct, raw_proposal, restricted_proposal FROM proposals
"""
SUBSCRIPTION_OVERRIDE = f"""{report()}
SELECT campaign, subscription_program, restricted_proposal, proposed_datediff FROM proposals
"""

CAMPAIGN_MANUFACTURERS = f"FROM {MANUFACTURERS}"
ATTACH_MANUFACTURER = f"""
SELECT campaign, category, manufacturer
FROM ({MONITOR_SLICE}) LEFT JOIN {MANUFACTURERS} USING (campaign)
"""
ATTACH_NOTES = f"""
SELECT campaign, notes, note FROM ({MONITOR_SLICE}) LEFT JOIN campaign_notes USING (campaign)
"""
SORT_BY_CATEGORY = f"""{ATTACH_MANUFACTURER}
ORDER BY category NULLS LAST, campaign NULLS FIRST, manufacturer NULLS FIRST
"""
REPORT_HEADERS = f"""{report()}
FROM guide g("campaign", "Manufacturer", "Therapeutic Category", "Subscription",
             "% Contract Complete", "datediff", "Status", "Current %", "10 hr Projected %",
             "Proposed Datediff", "My Notes", "AI Notes")
"""
SINK_REPORT_TABLES = reports_sql.CAMPAIGN_TOTALS

GEO_TOKENS = f"{geo_sql.WITH_TOKENS} SELECT list_id, pos, token FROM tokens"
GEO_CLASSIFY = f"{geo_sql.WITH_TOKENS} SELECT list_id, pos, token, kind FROM tokens"
GEO_RULES = geo_sql.GEO_RULES
SINK_GEO_RULES = f"SELECT list_id, rule, message FROM ({STREAM_GEO_RULES})"
