"""DuckDB SQL for the expected results of the table maintenance jobs."""

from pacekeeper.plans.audits_sql import CAMPAIGN_NAME_MATCHES, SUSPECT_SESSIONS
from pacekeeper.plans.common_sql import (
    IS_COUNTABLE,
    DATED_HITS,
    CAMPAIGN_TARGETS,
    HIT_DATE,
    IN_MONTH,
    IS_MONITORED,
    round_half_even,
    with_datediff,
)
from pacekeeper.plans.reports_sql import RESTRICTED_PROPOSAL
from pacekeeper.plans.throttles_sql import RULE_VERSIONS

HIT_LOG_INGEST = f"""
SELECT loaded_ts::DATE AS load_date, outcome, count(*) AS row_count,
       count(DISTINCT session_key) AS sessions
FROM (
    SELECT *,
        CASE WHEN coalesce(replace(campaign, ' ', ''), '') = '' THEN 'no_campaign'
             WHEN {HIT_DATE} IS NULL THEN 'bad_date'
             WHEN row_number() OVER copies > 1 THEN 'repeat' ELSE 'accepted' END AS outcome
    FROM campaign_hits
    WINDOW copies AS (PARTITION BY campaign, session_key, datekey, member_id, stream_name, hit_ts
                      ORDER BY loaded_ts)
)
GROUP BY ALL
"""

HIT_LOG_REPAIR = f"""
WITH reported AS (SELECT campaign, session_key, datekey, hit_ts FROM campaign_hits),
renamed AS (
    SELECT reported.* REPLACE (coalesce(suggested_campaign, campaign) AS campaign)
    FROM reported LEFT JOIN ({CAMPAIGN_NAME_MATCHES}) ON campaign = unknown_name
),
redated AS (
    SELECT * REPLACE (CASE WHEN {HIT_DATE} IS NULL AND hit_ts IS NOT NULL
                           THEN strftime(hit_ts, '%Y%m%d')::INTEGER ELSE datekey END AS datekey)
    FROM renamed
),
stages AS (
    SELECT 0 AS stage, * FROM reported UNION ALL SELECT 1, * FROM renamed
    UNION ALL SELECT 2, * FROM redated
    UNION ALL SELECT 3, * FROM redated ANTI JOIN ({SUSPECT_SESSIONS}) USING (session_key)
)
SELECT campaign, target, count(session_key) FILTER (stage = 0) AS reported_sessions,
       count(session_key) FILTER (stage = 1) - reported_sessions AS renamed_sessions,
       count(session_key) FILTER (stage = 2) - count(session_key) FILTER (stage = 1)
           AS redated_sessions,
       count(session_key) FILTER (stage = 2) - count(session_key) FILTER (stage = 3)
           AS removed_sessions,
       count(session_key) FILTER (stage = 3) AS repaired_sessions,
       CASE WHEN target > 0 THEN reported_sessions >= target END AS met_before,
       CASE WHEN target > 0 THEN repaired_sessions >= target END AS met_after
FROM {CAMPAIGN_TARGETS}
LEFT JOIN (SELECT DISTINCT stage, campaign, session_key FROM stages WHERE {IN_MONTH})
    USING (campaign)
GROUP BY campaign, target
"""

SESSION_LEDGER_UPSERT = f"""
SELECT campaign, session_key, count(*) AS hit_rows,
       min(datekey) FILTER ({HIT_DATE} IS NOT NULL) AS first_datekey,
       max(datekey) FILTER ({HIT_DATE} IS NOT NULL) AS last_datekey,
       max(loaded_ts) AS last_loaded_ts
FROM campaign_hits WHERE {IS_COUNTABLE} GROUP BY campaign, session_key
"""

CUSTOM_TARGETS_MERGE = """
WITH deciding AS (
    SELECT * FROM campaign_changes
    WHERE setting = 'custom_target' AND changed_ts >= TIMESTAMP '2024-02-15'
      AND (new_value IS NULL OR regexp_full_match(new_value, '[0-9]{1,18}'))
    QUALIFY row_number() OVER (PARTITION BY campaign ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT campaign, new_value::BIGINT AS custom_target, change_id,
       if(campaign IN (SELECT campaign FROM custom_targets), 'updated', 'inserted') AS origin
FROM deciding WHERE new_value IS NOT NULL
UNION ALL
SELECT campaign, custom_target, NULL, 'kept' FROM custom_targets ANTI JOIN deciding USING (campaign)
"""

THROTTLE_RULE_HISTORY = RULE_VERSIONS

MONTHLY_DELIVERY_BACKFILL = f"""
SELECT *, sum(new_sessions) OVER (PARTITION BY campaign ORDER BY month_key)::BIGINT
              AS sessions_to_date
FROM (
    SELECT campaign, month_key, count(DISTINCT session_key) AS sessions,
           count(DISTINCT session_key) FILTER (month_key = first_month) AS new_sessions
    FROM (SELECT *, min(month_key) OVER (PARTITION BY campaign, session_key) AS first_month
          FROM {DATED_HITS} WHERE {IS_MONITORED})
    GROUP BY campaign, month_key
)
"""


def _last_value_before_run_sql(predicate: str) -> str:
    """Build a subquery for the value of the last edit matching ``predicate`` before ``r.run_date``."""
    return f"""(
    SELECT new_value FROM campaign_changes c
    WHERE c.campaign = r.campaign AND changed_ts < run_date AND {predicate}
    ORDER BY changed_ts DESC, change_id DESC LIMIT 1)"""


def _pct_of_target_sql(part: str) -> str:
    pct_sql = round_half_even(f"{part} / monthly_target * 100", 100)
    return f"CASE WHEN monthly_target > 0 AND isfinite({pct_sql}) THEN {pct_sql} END"


_LAST_RULE = _last_value_before_run_sql("setting = 'datediffs'")
_LAST_TARGET = _last_value_before_run_sql(
    "setting = 'custom_target' AND coalesce(regexp_full_match(new_value, '[0-9]{1,18}'), true)"
)

PROPOSAL_HISTORY_BACKFILL = f"""
WITH runs AS (
    SELECT *, snapshot_date AS run_date FROM monitor_history
    WHERE monitor_name = '10 bizhr, 5w avg' AND campaign IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY campaign, snapshot_date)
),
known AS (
    SELECT *, {_LAST_RULE} AS rule,
           coalesce({_LAST_TARGET}::BIGINT, delivery_target) AS monthly_target,
           (SELECT count(DISTINCT session_key) FROM {DATED_HITS} h
            WHERE h.campaign = r.campaign AND loaded_ts < run_date
              AND last_day(hit_date) = last_day(run_date)) AS monthly_sessions
    FROM runs r
),
rated AS (
    SELECT *, {_pct_of_target_sql("monthly_sessions")} AS mtd_pct,
           {_pct_of_target_sql("projected_engagements")} AS projected_pct
    FROM {with_datediff("known", "rule")}
)
SELECT campaign, run_date, monthly_target, monthly_sessions, mtd_pct, projected_pct,
       datediff_value, restricted_proposal
FROM (SELECT *, {RESTRICTED_PROPOSAL} FROM rated)
"""
