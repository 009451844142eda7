"""DuckDB SQL for the throttle jobs."""

from pacekeeper.plans.common_sql import (
    CLAUSE_PATTERN,
    IS_COUNTABLE,
    DATED_HITS,
    CAMPAIGN_TARGETS,
    IN_MONTH,
    NOT_EXCLUDED,
    with_datediff,
)
from pacekeeper.plans.reports_sql import report

RULE_CHANGES = with_datediff(
    """(SELECT * FROM campaign_changes WHERE setting = 'datediffs'
        QUALIFY row_number() OVER (PARTITION BY campaign, changed_ts ORDER BY change_id DESC) = 1
    )""",
    "new_value",
)

RULE_VERSIONS = f"""
SELECT campaign, row_number() OVER in_order::INTEGER AS version_no, change_id,
       changed_ts AS valid_from, lead(changed_ts) OVER in_order AS valid_to, datediff_value
FROM (
    SELECT * FROM {RULE_CHANGES}
    QUALIFY [new_value] IS DISTINCT FROM
            lag([new_value]) OVER (PARTITION BY campaign ORDER BY changed_ts)
)
WINDOW in_order AS (PARTITION BY campaign ORDER BY changed_ts)
"""

BIRTH_DATES = (
    "(SELECT member_id, min(date_of_birth) AS born FROM audience GROUP BY member_id)"
)

_PARSED_RULES = with_datediff("monitor_output", "datediffs")

_ADMISSION_PREDICATE = """CASE comparison WHEN '<' THEN age % modulus < threshold
                             WHEN '<=' THEN age % modulus <= threshold
                             WHEN '>' THEN age % modulus > threshold
                             WHEN '>=' THEN age % modulus >= threshold END"""

CURRENT_THROTTLES = f"""
SELECT campaign, monitor_name, datediff, datediff_value, datediff_kind FROM {_PARSED_RULES}
"""

THROTTLE_PROPOSALS = f"""{report()}
SELECT campaign, datediff_value, datediff_kind, projected_pct, mtd_pct, raw_proposal,
       restricted_proposal, proposed_datediff
FROM proposals
"""

THROTTLE_RULE_REWRITE = rf"""{report()}
SELECT DISTINCT campaign, datediffs AS old_rule, floor(proposed_datediff)::BIGINT AS new_threshold,
       len(thresholds)::INTEGER AS clauses,
       CASE WHEN clauses > 0 THEN regexp_replace(datediffs, {CLAUSE_PATTERN}, '\1' || new_threshold, 'g')
       END AS new_rule
FROM proposals WHERE proposed_datediff IS NOT NULL
"""

PACING_ACTION_SUMMARY = f"""{report()}
SELECT coalesce(lower(g.group_code), 'ungrouped') AS group_code,
       CASE WHEN proposed_datediff IS NULL OR proposed_datediff = datediff_value THEN 'keep'
            WHEN proposed_datediff = 999 THEN 'pause'
            WHEN proposed_datediff > datediff_value THEN 'tighten' ELSE 'loosen'
       END AS pacing_action,
       count(DISTINCT campaign) AS campaigns
FROM proposals p
LEFT JOIN category_groups g ON g.category = p.category AND g.group_code IS NOT NULL
GROUP BY 1, 2
"""


def _proposals_as_of_sql(as_of_date: str) -> str:
    return report(hit_test=f"loaded_ts < TIMESTAMP '{as_of_date}'") + (
        "SELECT campaign, proposed_datediff FROM proposals WHERE proposed_datediff IS NOT NULL"
    )


REPORT_RUN_DIFF = f"""
WITH earlier AS ({_proposals_as_of_sql("2024-02-15")}), later AS ({_proposals_as_of_sql("2024-02-22")})
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'dropped' FROM (FROM earlier EXCEPT FROM later)
"""

PROPOSAL_UPTAKE = f"""{report(hit_test="loaded_ts < TIMESTAMP '2024-02-15 08:00:00'")}
SELECT DISTINCT campaign, p.datediff_value, proposed_datediff, changed_ts,
       c.datediff_value AS new_threshold,
       CASE WHEN changed_ts IS NULL OR new_threshold = p.datediff_value THEN 'ignored'
            WHEN new_threshold IS NULL THEN 'unreadable'
            WHEN new_threshold IN (99, 999) AND proposed_datediff IN (99, 999) THEN 'applied'
            WHEN new_threshold IN (floor(proposed_datediff), ceil(proposed_datediff)) THEN 'applied'
            WHEN sign(new_threshold - p.datediff_value) = sign(proposed_datediff - p.datediff_value)
                THEN 'followed'
            ELSE 'overruled' END AS outcome
FROM proposals p LEFT JOIN (
    SELECT * FROM {RULE_CHANGES}
    WHERE changed_ts BETWEEN TIMESTAMP '2024-02-15 08:00:00' AND TIMESTAMP '2024-02-22 08:00:00'
    QUALIFY changed_ts = max(changed_ts) OVER (PARTITION BY campaign)
) c USING (campaign)
WHERE proposed_datediff IS NOT NULL AND proposed_datediff IS DISTINCT FROM p.datediff_value
"""

PAUSE_LATENCY = f"""
WITH sessions AS (
    SELECT campaign, min(coalesce(hit_ts, hit_date)) AS began_ts,
           row_number() OVER (PARTITION BY campaign ORDER BY began_ts) AS place
    FROM {DATED_HITS} WHERE {IS_COUNTABLE} AND {IN_MONTH} GROUP BY campaign, session_key
),
paused AS (
    SELECT campaign, target, began_ts AS reached_ts,
           min(valid_from) FILTER (
               datediff_value IN (99, 999) AND coalesce(valid_to > began_ts, true)) AS paused_ts
    FROM sessions JOIN {CAMPAIGN_TARGETS} USING (campaign) LEFT JOIN ({RULE_VERSIONS}) USING (campaign)
    WHERE place = target AND NOT contains(campaign, 'Survey Control') GROUP BY ALL
)
SELECT *,
       CASE WHEN paused_ts IS NULL THEN 'never paused'
            WHEN paused_ts <= reached_ts THEN 'already paused'
            WHEN paused_ts < TIMESTAMP '2024-03-01' THEN 'paused' ELSE 'paused later'
       END AS pause_status,
       if(paused_ts < reached_ts, 0, (epoch_us(paused_ts) - epoch_us(reached_ts)) / 3600e6)
           AS hours_to_pause,
       (SELECT count(*) FROM sessions s
        WHERE s.campaign = p.campaign AND place > target AND coalesce(began_ts < paused_ts, true))
           AS surplus_sessions
FROM paused p
"""

PROPOSAL_OUTCOME_REPLAY = f"""{report()},
throttles AS (
    SELECT campaign, floor(max(proposed_datediff))::BIGINT AS new_threshold
    FROM proposals WHERE proposed_datediff > datediff_value GROUP BY campaign
),
judged AS (
    SELECT campaign, session_key, hit_date - born AS age,
           CASE WHEN datekey < 20240215 THEN 'kept' WHEN new_threshold IN (99, 999) THEN 'blocked'
                WHEN age IS NULL OR age < 0 THEN 'undecided'
                WHEN age % 100 >= new_threshold THEN 'kept' ELSE 'blocked' END AS verdict
    FROM {DATED_HITS} JOIN throttles USING (campaign) LEFT JOIN {BIRTH_DATES} USING (member_id)
    WHERE {IN_MONTH}
)
SELECT campaign, new_threshold, target,
       count(DISTINCT session_key) FILTER (verdict = 'kept') AS kept_sessions,
       count(DISTINCT session_key) FILTER (verdict <> 'blocked') - kept_sessions
           AS undecided_sessions,
       count(DISTINCT session_key) - kept_sessions - undecided_sessions AS blocked_sessions,
       if(target > 0, kept_sessions / target * 100, NULL) AS replayed_pct
FROM throttles JOIN {CAMPAIGN_TARGETS} USING (campaign) LEFT JOIN judged USING (campaign)
GROUP BY campaign, new_threshold, target
"""

THROTTLE_RULE_LINT = f"""
SELECT campaign, problem, count(*) AS rule_texts
FROM (
    SELECT DISTINCT campaign, datediffs, unnest([
        CASE WHEN datediffs IS NULL THEN 'missing' END,
        CASE WHEN len(string_split(datediffs, 'DateDiffDays(')) - 1 > len(thresholds)
             THEN 'unread_clause' END,
        CASE WHEN datediff_kind = 'conflict' THEN 'conflict' END,
        CASE WHEN list_has_any(comparisons, ['<', '<=']) THEN 'reversed' END,
        CASE WHEN len([m FOR m IN moduli IF ltrim(m, '0') <> '100']) > 0 THEN 'other_modulus' END
    ]) AS problem
    FROM {_PARSED_RULES}
)
WHERE campaign IS NOT NULL AND problem IS NOT NULL GROUP BY ALL
"""

THROTTLE_ADMITTED_AUDIENCE = f"""
WITH ages AS (
    SELECT DATE '2024-02-15' - born AS age FROM {BIRTH_DATES} WHERE age >= 0
),
used AS (
    SELECT DISTINCT * FROM (
        SELECT campaign, try_cast(unnest(moduli) AS BIGINT) AS modulus,
               unnest(comparisons) AS comparison,
               try_cast(unnest(thresholds) AS BIGINT) AS threshold
        FROM {_PARSED_RULES}
    ) WHERE campaign IS NOT NULL AND modulus > 0 AND threshold IS NOT NULL
)
SELECT *, admitted_members / nullif((SELECT count(*) FROM ages), 0) * 100 AS admitted_pct
FROM (SELECT *, (SELECT count(*) FROM ages WHERE {_ADMISSION_PREDICATE}) AS admitted_members FROM used)
"""

THROTTLE_COMPLIANCE = f"""
SELECT campaign, count(*) AS hit_rows, count(*) FILTER (checked) AS checked_hits,
       count(*) FILTER (checked AND NOT {_ADMISSION_PREDICATE}) AS violations
FROM (
    SELECT h.campaign, hit_ts::DATE - born AS age,
           nullif(try_cast(moduli[1] AS BIGINT), 0) AS modulus,
           comparisons[1] AS comparison, try_cast(thresholds[1] AS BIGINT) AS threshold,
           age >= 0 AND len(thresholds) = 1 AND modulus > 0 AND threshold IS NOT NULL AS checked
    FROM (SELECT * FROM campaign_hits WHERE campaign IS NOT NULL AND hit_ts IS NOT NULL) h
    ASOF LEFT JOIN {RULE_CHANGES} r ON r.campaign = h.campaign AND h.hit_ts >= r.changed_ts
    LEFT JOIN {BIRTH_DATES} USING (member_id)
)
GROUP BY campaign
"""

THROTTLE_CHANGE_EFFECT = f"""
SELECT change_id, c.campaign, changed_ts, old_threshold, new_threshold,
       count(DISTINCT session_key) FILTER (hit_ts < changed_ts) AS sessions_before,
       count(DISTINCT session_key) FILTER (hit_ts >= changed_ts) AS sessions_after
FROM (
    SELECT change_id, campaign, changed_ts, datediff_value AS new_threshold,
           lag(datediff_value) OVER (PARTITION BY campaign ORDER BY changed_ts) AS old_threshold
    FROM {RULE_CHANGES}
) c
LEFT JOIN campaign_hits h ON h.campaign = c.campaign
     AND hit_ts >= changed_ts - INTERVAL 168 HOURS AND hit_ts < changed_ts + INTERVAL 168 HOURS
WHERE old_threshold <> new_threshold GROUP BY ALL
"""

THROTTLE_RESPONSE_FIT = f"""
SELECT change_set, count(*) AS changes,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM (
    SELECT unnest([if(new_threshold > old_threshold, 'tighten', 'loosen'), 'all']) AS change_set,
           ln((100 - new_threshold) / (100 - old_threshold)) AS x,
           ln(sessions_after / sessions_before) AS y
    FROM ({THROTTLE_CHANGE_EFFECT})
    WHERE old_threshold < 99 AND new_threshold < 99 AND sessions_before > 0 AND sessions_after > 0
)
GROUP BY change_set
"""

CAMPAIGN_LAST_UPDATE = """
SELECT c.campaign, change_id, changed_ts,
       CASE setting WHEN 'datediffs' THEN 'pacing change' WHEN 'custom_target' THEN 'target change'
            WHEN 'assignment' THEN if(new_value = 'unassigned', 'unassignment', 'assignment')
            ELSE 'other' END AS update_type,
       (DATE '2024-02-15' - changed_ts::DATE)::INTEGER AS days_since,
       count(DISTINCT session_key) AS sessions_since
FROM (
    SELECT * FROM campaign_changes WHERE changed_ts < TIMESTAMP '2024-02-15'
    QUALIFY row_number() OVER (PARTITION BY campaign ORDER BY changed_ts DESC, change_id DESC) = 1
) c
LEFT JOIN campaign_hits h
       ON h.campaign = c.campaign AND hit_ts >= changed_ts AND hit_ts < TIMESTAMP '2024-02-15'
GROUP BY ALL
"""

MONTH_START_RESUME = f"""
WITH known AS (SELECT DISTINCT * FROM campaign_changes WHERE changed_ts < TIMESTAMP '2024-03-01'),
versions AS (
    SELECT *, max(version_no) FILTER (NOT coalesce(datediff_value IN (99, 999), false))
                  OVER (PARTITION BY campaign) AS last_running
    FROM ({RULE_VERSIONS}) JOIN known USING (campaign, change_id)
),
paced AS (
    SELECT campaign, max(total_engagements) AS total FROM monitor_output
    ANTI JOIN maxed_out USING (campaign)
    WHERE {NOT_EXCLUDED} AND NOT contains(campaign, 'Survey Control')
    GROUP BY campaign
    HAVING count(*) FILTER (lower(trim(subscription_program, ' ')) IN ('1', 'true')) = 0
),
delivered AS (
    SELECT campaign, count(DISTINCT session_key) AS sessions FROM campaign_hits
    WHERE loaded_ts < TIMESTAMP '2024-03-01' GROUP BY campaign
),
assignments AS (
    SELECT campaign, new_value AS assignment FROM known WHERE setting = 'assignment'
    QUALIFY row_number() OVER (PARTITION BY campaign ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT paced.campaign, pause.valid_from AS paused_since, restored.new_value AS restored_rule,
       restored.datediff_value AS restored_threshold,
       CASE WHEN total > 0 THEN greatest(total - coalesce(sessions, 0), 0) END
           AS remaining_sessions,
       CASE WHEN assignment = 'unassigned' THEN 'ended' WHEN remaining_sessions = 0 THEN 'fulfilled'
            WHEN pause.last_running IS NULL THEN 'review' ELSE 'resume' END AS resume_action
FROM paced LEFT JOIN delivered USING (campaign) LEFT JOIN assignments USING (campaign)
JOIN versions pause
    ON pause.campaign = paced.campaign AND pause.version_no = coalesce(pause.last_running, 0) + 1
LEFT JOIN versions restored
    ON restored.campaign = paced.campaign AND restored.version_no = restored.last_running
"""
