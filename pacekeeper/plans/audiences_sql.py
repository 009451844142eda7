"""DuckDB SQL reference queries for the audience jobs."""

from pacekeeper.plans.common_sql import (
    CAMPAIGN_SESSIONS,
    IS_COUNTABLE,
    CAMPAIGN_TARGETS,
)

REACH_AND_FREQUENCY = f"""
SELECT campaign, count(*) AS members, count(*) FILTER (frequency = 1) AS members_once,
       count(*) FILTER (frequency >= 3) AS members_3_plus, avg(frequency) AS mean_frequency,
       median(frequency) AS median_frequency, max(frequency) AS max_frequency
FROM (
    SELECT campaign, count(DISTINCT session_key) AS frequency FROM campaign_hits
    WHERE {IS_COUNTABLE} AND member_id IS NOT NULL GROUP BY campaign, member_id
)
GROUP BY campaign
"""

DELIVERY_BY_STATE = f"""
SELECT campaign, coalesce(home, 'unknown') AS state, count(DISTINCT session_key) AS sessions,
       count(DISTINCT member_id) AS members
FROM campaign_hits LEFT JOIN (
    SELECT member_id, any_value(letters) AS home
    FROM (SELECT *, upper(regexp_extract(city_state_zip, ', *([A-Za-z][A-Za-z])[-, 0-9]*$', 1))
                        AS letters FROM audience)
    WHERE letters <> '' GROUP BY member_id HAVING count(DISTINCT letters) = 1
) USING (member_id)
WHERE {IS_COUNTABLE} GROUP BY 1, 2
"""

SURVEY_CONTROL_CONTAMINATION = """
WITH firsts AS (SELECT campaign, member_id, min(hit_ts) AS first_ts FROM campaign_hits GROUP BY ALL)
SELECT c.campaign AS control_campaign, base_campaign, count(c.member_id) AS control_members,
       (SELECT count(member_id) FROM firsts WHERE campaign = base_campaign) AS base_members,
       count(b.member_id) AS shared_members,
       count(*) FILTER (b.first_ts < c.first_ts) AS exposed_first,
       shared_members / nullif(control_members, 0) AS contamination
FROM (SELECT *, left(campaign, -length(' Survey Control')) AS base_campaign FROM firsts
      WHERE ends_with(campaign, ' Survey Control')) c
LEFT JOIN firsts b ON b.campaign = base_campaign AND b.member_id = c.member_id
GROUP BY c.campaign, base_campaign
"""

CAMPAIGN_OVERLAP = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY campaign) AS size FROM {CAMPAIGN_SESSIONS})
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS shared_sessions,
       a.size AS sessions_a, b.size AS sessions_b,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b ON a.session_key = b.session_key AND a.campaign < b.campaign
GROUP BY a.campaign, b.campaign, a.size, b.size HAVING count(*) >= 3
"""

COMPETING_CAMPAIGN_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([campaign_a, campaign_b]) AS a, unnest([campaign_b, campaign_a]) AS b
    FROM ({CAMPAIGN_OVERLAP})
    WHERE 20 * shared_sessions >= sessions_a + sessions_b - shared_sessions
),
rivals AS (
    SELECT DISTINCT campaign, campaign AS rival FROM {CAMPAIGN_SESSIONS}
    UNION
    SELECT campaign, b FROM rivals JOIN links ON a = rival
),
grouped AS (SELECT campaign, min(rival) AS group_name FROM rivals GROUP BY campaign)
SELECT campaign, group_name, group_size, group_sessions
FROM grouped JOIN (
    SELECT group_name, count(DISTINCT campaign) AS group_size,
           count(DISTINCT session_key) AS group_sessions
    FROM grouped JOIN {CAMPAIGN_SESSIONS} USING (campaign) GROUP BY group_name
) USING (group_name)
"""

SHARED_SESSION_ALLOCATION = f"""
WITH RECURSIVE supply AS (
    SELECT DISTINCT campaign, target, session_key FROM campaign_hits JOIN {CAMPAIGN_TARGETS} USING (campaign)
    WHERE {IS_COUNTABLE} AND target > 0 AND datekey BETWEEN 20240101 AND 20240131
),
passes AS (
    SELECT -1 AS pass, campaign, target, count(*) AS sessions, NULL::DOUBLE AS admit_rate,
           NULL::DOUBLE AS expected_sessions, 1::DOUBLE AS next_rate
    FROM supply GROUP BY campaign, target
    UNION ALL
    SELECT pass + 1, campaign, target, sessions, next_rate, sum(next_rate / session_load),
           least(1, next_rate * 1.03 * target / sum(next_rate / session_load))
    FROM (
        SELECT *, greatest(1, sum(next_rate) OVER (PARTITION BY session_key)) AS session_load
        FROM passes JOIN supply USING (campaign, target)
    )
    WHERE pass < 10 GROUP BY pass, campaign, target, sessions, next_rate
)
SELECT campaign, target, sessions, admit_rate, expected_sessions FROM passes WHERE pass = 10
"""
