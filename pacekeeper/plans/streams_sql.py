"""DuckDB SQL for the expected output of each streaming job after it processes a full table."""

from pacekeeper.plans.common_sql import (
    CATEGORIES,
    IS_COUNTABLE,
    DATED_HITS,
    CAMPAIGN_TARGETS,
    IN_MONTH,
    nan_to_null,
)
from pacekeeper.plans.geo_sql import GEO_REJECTS, GEO_RULES
from pacekeeper.plans.reports_sql import QUICK_GUIDE

STREAM_QUICK_GUIDE = QUICK_GUIDE

STREAM_PACING_PROGRESS = f"""
SELECT campaign, count(DISTINCT session_key) AS lifetime_sessions,
       count(DISTINCT session_key) FILTER ({IN_MONTH}) AS monthly_sessions,
       CASE WHEN contracted_total > 0 THEN lifetime_sessions / contracted_total * 100
       END AS contract_pct,
       CASE WHEN target > 0 THEN monthly_sessions / target * 100 END AS mtd_pct
FROM campaign_hits JOIN {CAMPAIGN_TARGETS} USING (campaign) WHERE {IS_COUNTABLE}
GROUP BY campaign, target, contracted_total
"""

STREAM_TARGET_ALERTS = f"""
SELECT campaign, target, min(first_load) AS reached_ts, min(so_far) AS sessions_at_alert
FROM (
    SELECT campaign, min(loaded_ts) AS first_load,
           count(*) OVER (PARTITION BY campaign ORDER BY first_load) AS so_far
    FROM campaign_hits WHERE {IS_COUNTABLE} AND {IN_MONTH} GROUP BY campaign, session_key
) JOIN {CAMPAIGN_TARGETS} USING (campaign)
WHERE target > 0 AND so_far >= target AND NOT contains(campaign, 'Survey Control') GROUP BY ALL
"""

STREAM_BILLABLE_SESSIONS = f"""
SELECT DISTINCT campaign, session_key, month_key FROM {DATED_HITS} WHERE {IS_COUNTABLE}
"""

STREAM_CATEGORY_WINDOWS = f"""
SELECT category, date_trunc('hour', hit_ts) - to_hours(back) AS window_start,
       count(*) AS hit_rows, count(DISTINCT session_key) AS sessions
FROM campaign_hits JOIN {CATEGORIES} USING (campaign), range(10) r(back)
WHERE hit_ts IS NOT NULL GROUP BY ALL
"""

STREAM_MEMBER_VISITS = """
SELECT member_id, min(hit_ts) AS visit_start, max(hit_ts) AS visit_end, count(*) AS hit_rows,
       count(DISTINCT session_key) AS sessions, count(DISTINCT campaign) AS campaigns
FROM (
    SELECT *, count(*) FILTER (hit_ts > previous_ts + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY member_id ORDER BY hit_ts) AS visit_no
    FROM (SELECT *, lag(hit_ts) OVER (PARTITION BY member_id ORDER BY hit_ts) AS previous_ts
          FROM campaign_hits WHERE member_id IS NOT NULL AND hit_ts IS NOT NULL)
)
GROUP BY member_id, visit_no
"""

STREAM_CONTROL_EXPOSURE = """
SELECT DISTINCT c.campaign AS control_campaign, c.member_id, c.hit_ts AS control_ts,
       e.hit_ts AS exposure_ts
FROM campaign_hits c JOIN campaign_hits e
  ON c.campaign = e.campaign || ' Survey Control' AND c.member_id = e.member_id
 AND e.hit_ts BETWEEN c.hit_ts - INTERVAL 840 HOURS AND c.hit_ts
"""

STREAM_MONITOR_UPSERT = f"""
SELECT campaign, monitor_name, snapshot_id, snapshot_date, rate_classification, delivery_target,
       delivered_engagements, {nan_to_null("projected_engagements")} AS projected_engagements
FROM monitor_history WHERE campaign IS NOT NULL AND monitor_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY campaign, monitor_name ORDER BY snapshot_date DESC, snapshot_id DESC) = 1
"""

STREAM_GEO_RULES = f"""
SELECT list_id, rule IS NOT NULL AS accepted,
       len(string_split(coalesce(raw, ''), ','))::INTEGER AS tokens, rule, message
FROM geo_lists LEFT JOIN ({GEO_RULES}) USING (list_id) LEFT JOIN ({GEO_REJECTS}) USING (list_id)
"""
