"""DuckDB SQL reference queries for the audit jobs."""

from pacekeeper.plans.common_sql import (
    IS_CAMPAIGN_LEVEL,
    IS_COUNTABLE,
    DATED_HITS,
    HIT_DATE,
    IN_MONTH,
    IN_MONTH_TO_DATE,
    IS_MONITORED,
)
from pacekeeper.plans.reports_sql import QUICK_GUIDE

_CONFIGURED_CAMPAIGNS = """(
    SELECT DISTINCT campaign FROM custom_targets
    UNION ALL SELECT DISTINCT campaign FROM excluded_campaigns
    UNION ALL SELECT DISTINCT campaign FROM maxed_out
    UNION ALL SELECT DISTINCT campaign FROM campaign_notes
)"""

INPUT_QUALITY_AUDIT = f"""
WITH hit_checks AS (
    SELECT count(*) AS rows_checked,
        count(*) FILTER (campaign IS NULL) AS hit_no_campaign,
        count(*) FILTER (session_key IS NULL) AS hit_no_session,
        count(*) FILTER ({HIT_DATE} IS NULL) AS hit_bad_date,
        count(campaign) - count(*) FILTER ({IS_MONITORED}) AS hit_unmonitored,
        count(member_id) - count(*) FILTER (member_id IN (SELECT member_id FROM audience))
            AS hit_unknown_member,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_hits)) AS hit_repeat
    FROM campaign_hits
),
monitor_checks AS (
    SELECT count(*) AS rows_checked,
        count(*) FILTER (coalesce(delivery_target, 0) <= 0) AS monitor_bad_target,
        count(*) FILTER (coalesce(total_engagements, 0) <= 0) AS monitor_bad_contract,
        count(*) FILTER (coalesce(isnan(projected_over_under_budget), true))
            AS monitor_no_projection,
        count(*) FILTER (datediffs IS NULL) AS monitor_no_rule,
        count(*) - count(DISTINCT (campaign, monitor_name)) AS monitor_repeated_key
    FROM monitor_output
)
SELECT check_name, rows_checked, rows_failed FROM (
    (UNPIVOT hit_checks ON COLUMNS('^hit_') INTO NAME check_name VALUE rows_failed)
    UNION ALL
    (UNPIVOT monitor_checks ON COLUMNS('^monitor_') INTO NAME check_name VALUE rows_failed)
)
"""

MONITOR_CONFLICTS = f"""
SELECT campaign, count(*) AS monitor_rows, count(DISTINCT [delivery_target]) AS targets,
       count(DISTINCT [total_engagements]) AS contracts,
       count(DISTINCT [condition_category]) AS categories,
       count(DISTINCT [datediffs]) AS rule_texts
FROM monitor_output WHERE campaign IS NOT NULL AND {IS_CAMPAIGN_LEVEL}
GROUP BY campaign HAVING greatest(targets, contracts, categories, rule_texts) > 1
"""

CAMPAIGN_COVERAGE_AUDIT = f"""
SELECT campaign,
       CASE WHEN campaign IN (SELECT campaign FROM campaign_hits) THEN 'unmonitored'
            WHEN {IS_MONITORED} THEN 'never_delivered' ELSE 'stale_entry' END AS problem,
       (SELECT count(DISTINCT session_key) FROM campaign_hits h WHERE h.campaign = n.campaign)
           AS sessions,
       (SELECT count(*) FROM {_CONFIGURED_CAMPAIGNS} c WHERE c.campaign = n.campaign)::INTEGER
           AS config_tables
FROM (
    (SELECT campaign FROM campaign_hits UNION SELECT campaign FROM monitor_output
     UNION FROM {_CONFIGURED_CAMPAIGNS})
    EXCEPT (SELECT campaign FROM campaign_hits INTERSECT SELECT campaign FROM monitor_output)
) n
WHERE campaign IS NOT NULL
"""

QUICK_GUIDE_OMISSIONS = f"""
WITH whole AS (SELECT * FROM monitor_output WHERE campaign IS NOT NULL AND {IS_CAMPAIGN_LEVEL})
SELECT campaign,
       CASE WHEN campaign IN (SELECT campaign FROM excluded_campaigns) THEN 'excluded'
            WHEN campaign NOT IN (SELECT campaign FROM whole) THEN 'stream_level_only'
            WHEN campaign IN (SELECT campaign FROM whole WHERE monitor_name = '10 bizhr, 5w avg')
                THEN 'never_delivered'
            ELSE 'no_ten_hour_forecast' END AS reason,
       (SELECT count(DISTINCT session_key) FROM campaign_hits h
        WHERE h.campaign = missing.campaign AND {IN_MONTH}) AS monthly_sessions
FROM (SELECT campaign FROM monitor_output EXCEPT SELECT campaign FROM ({QUICK_GUIDE})) missing
WHERE campaign IS NOT NULL
"""

_NORMALIZED_NAME = "regexp_replace(trim(lower(campaign), ' '), ' +', ' ', 'g')"

# DuckDB's levenshtein counts bytes, so it is only a prefilter; single edits are then checked explicitly.
CAMPAIGN_NAME_MATCHES = f"""
WITH strays AS (
    SELECT campaign AS unknown_name, {_NORMALIZED_NAME} AS u
    FROM ((SELECT campaign FROM campaign_hits UNION FROM {_CONFIGURED_CAMPAIGNS})
          EXCEPT SELECT campaign FROM monitor_output)
    WHERE campaign IS NOT NULL
),
nearby AS MATERIALIZED (
    SELECT * FROM strays, (SELECT DISTINCT campaign, {_NORMALIZED_NAME} AS m FROM monitor_output)
    WHERE abs(length(u) - length(m)) <= 1 AND levenshtein(u, m) <= 4
),
matches AS (
    SELECT unknown_name, campaign, (u <> m)::INTEGER AS distance
    FROM (SELECT *, unnest(range(length(u) + 1)) AS same FROM nearby)
    WHERE left(u, same) = left(m, same)
      AND substr(u, same + 1 + (length(u) >= length(m))::INTEGER)
        = substr(m, same + 1 + (length(m) >= length(u))::INTEGER)
)
SELECT unknown_name, campaign AS suggested_campaign, distance
FROM strays LEFT JOIN matches USING (unknown_name)
QUALIFY row_number() OVER (PARTITION BY unknown_name ORDER BY distance, campaign) = 1
"""

DELIVERED_COUNT_RECONCILIATION = f"""
SELECT campaign, max(delivered_engagements) AS reported, count(DISTINCT session_key) AS logged,
       count(DISTINCT session_key) FILTER (loaded_ts < TIMESTAMP '2024-02-15') AS logged_in_time,
       reported - logged AS difference
FROM monitor_output
LEFT JOIN (SELECT * FROM campaign_hits WHERE {IN_MONTH_TO_DATE}) USING (campaign)
WHERE campaign IS NOT NULL AND monitor_name = '10 bizhr, 5w avg' AND {IS_CAMPAIGN_LEVEL}
GROUP BY campaign
"""

LATE_HIT_RESTATEMENT = f"""
SELECT campaign, month_key,
       count(DISTINCT session_key) FILTER (loaded_ts::DATE <= last_day(hit_date))
           AS sessions_at_close,
       count(DISTINCT session_key) AS final_sessions,
       final_sessions - sessions_at_close AS added_sessions
FROM {DATED_HITS} WHERE {IS_COUNTABLE} GROUP BY campaign, month_key HAVING added_sessions > 0
"""

SUSPECT_SESSIONS = """
SELECT session_key, count(DISTINCT campaign) AS campaigns, count(*) AS hit_rows,
       min(hit_ts) AS first_ts, max(hit_ts) AS last_ts
FROM campaign_hits WHERE session_key IS NOT NULL
GROUP BY session_key HAVING campaigns >= 10 OR last_ts > first_ts + INTERVAL 24 HOURS
"""
