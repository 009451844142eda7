"""DuckDB SQL equivalents of the delivery jobs."""

from pacekeeper.plans.common_sql import (
    CAMPAIGN_SESSIONS,
    CATEGORIES,
    IS_COUNTABLE,
    DATED_HITS,
    CAMPAIGN_TARGETS,
    IN_MONTH,
    IN_MONTH_TO_DATE,
    MANUFACTURERS,
    IS_MONITORED,
    NOT_EXCLUDED,
    with_datediff,
)
from pacekeeper.plans.reports_sql import (
    PROPOSED_DATEDIFF,
    RESTRICTED_PROPOSAL,
    session_counts,
)

MONTHLY_COUNTS = f"""(
    SELECT campaign, month_key, count(DISTINCT session_key) AS sessions
    FROM {DATED_HITS} GROUP BY ALL
)"""

DAILY_COUNTS = f"""(
    SELECT campaign, hit_date, count(DISTINCT session_key) AS sessions
    FROM {DATED_HITS} WHERE campaign IS NOT NULL GROUP BY ALL
)"""


def days(start_date: str, end_date: str) -> str:
    """Return a date spine subquery with one ``hit_date`` per day, including both endpoints."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({series})::DATE AS hit_date)"


CAMPAIGN_SESSION_COUNTS = (
    f"SELECT * FROM ({session_counts('campaign_hits')}) WHERE {IS_MONITORED}"
)

DAILY_PACING_CURVE = f"""
SELECT campaign, hit_date, target, count(*) FILTER (first_day = hit_date) AS new_sessions,
       count(*) FILTER (first_day <= hit_date) AS mtd_sessions,
       mtd_sessions / (target::DOUBLE * day(hit_date) / 29) * 100 AS pace_pct
FROM {CAMPAIGN_TARGETS} CROSS JOIN {days("2024-02-01", "2024-02-29")}
LEFT JOIN (SELECT campaign, min(hit_date) AS first_day FROM {DATED_HITS}
           WHERE {IS_COUNTABLE} AND {IN_MONTH} GROUP BY campaign, session_key) USING (campaign)
WHERE target > 0 GROUP BY campaign, hit_date, target
"""

CONTRACT_COMPLETION_DATES = f"""
SELECT campaign, contracted_total, count(first_day) AS sessions,
       min(first_day) FILTER (place = contracted_total) AS completed_on,
       greatest(sessions - contracted_total, 0) AS surplus_sessions,
       greatest(contracted_total - sessions, 0) AS remaining_sessions
FROM {CAMPAIGN_TARGETS} LEFT JOIN (
    SELECT campaign, min(hit_date) AS first_day,
           row_number() OVER (PARTITION BY campaign ORDER BY first_day) AS place
    FROM {DATED_HITS} WHERE {IS_COUNTABLE} GROUP BY campaign, session_key
) USING (campaign)
WHERE contracted_total > 0 GROUP BY campaign, contracted_total
"""

ROLLING_SESSIONS = f"""
WITH active AS (SELECT DISTINCT campaign, session_key, hit_date FROM {DATED_HITS} WHERE {IS_COUNTABLE})
SELECT d.campaign, d.hit_date,
       count(DISTINCT session_key) FILTER (a.hit_date = d.hit_date) AS sessions_1d,
       count(DISTINCT session_key) FILTER (a.hit_date > d.hit_date - 7) AS sessions_7d,
       count(DISTINCT session_key) AS sessions_35d
FROM (SELECT DISTINCT campaign, hit_date FROM active) d
JOIN active a ON a.campaign = d.campaign AND a.hit_date BETWEEN d.hit_date - 34 AND d.hit_date
GROUP BY ALL
"""

DELIVERY_GAPS = f"""
SELECT campaign, min(hit_date) AS gap_start, max(hit_date) AS gap_end,
       count(*)::INTEGER AS gap_days, max(hit_date) = DATE '2024-03-31' AS still_open
FROM (
    SELECT *, count(sessions) OVER (PARTITION BY campaign ORDER BY hit_date) AS active_so_far
    FROM {CAMPAIGN_TARGETS} CROSS JOIN {days("2023-11-01", "2024-03-31")}
    LEFT JOIN {DAILY_COUNTS} USING (campaign, hit_date)
)
WHERE sessions IS NULL AND active_so_far > 0
GROUP BY campaign, active_so_far HAVING count(*) >= 3
"""

_PRIOR_WEEKS_SUM = " + ".join(
    f"lag(sessions, {7 * weeks}) OVER by_day" for weeks in range(1, 6)
)

DELIVERY_ANOMALIES = f"""
SELECT campaign, hit_date, sessions, earlier / 5 AS baseline,
       if(sessions > baseline, 'spike', 'drop') AS direction
FROM (
    SELECT *, {_PRIOR_WEEKS_SUM} AS earlier
    FROM (
        SELECT campaign, hit_date, coalesce(sessions, 0) AS sessions
        FROM (SELECT DISTINCT campaign FROM campaign_hits)
        CROSS JOIN {days("2023-11-01", "2024-03-31")}
        LEFT JOIN {DAILY_COUNTS} USING (campaign, hit_date)
    )
    WINDOW by_day AS (PARTITION BY campaign ORDER BY hit_date)
)
WHERE (5 * sessions - earlier) * (5 * sessions - earlier) > 16 * greatest(5 * earlier, 25)
"""

SHORTFALL_ROLLOVER = f"""
WITH RECURSIVE months AS (
    SELECT campaign, month_key, target, coalesce(sessions, 0) AS sessions,
           row_number() OVER (PARTITION BY campaign ORDER BY month_key) AS place
    FROM (
        SELECT campaign, strftime(snapshot_date, '%Y%m')::INTEGER AS month_key,
               first(delivery_target ORDER BY snapshot_date DESC, snapshot_id DESC) AS target
        FROM monitor_history WHERE campaign IS NOT NULL AND delivery_target > 0 GROUP BY ALL
    ) LEFT JOIN {MONTHLY_COUNTS} USING (campaign, month_key)
),
carried AS (
    SELECT *, 0::BIGINT AS owed_in, greatest(target - sessions, 0) AS owed_out
    FROM months WHERE place = 1
    UNION ALL
    SELECT m.*, owed_out, greatest(owed_out + m.target - m.sessions, 0)
    FROM carried c JOIN months m ON m.campaign = c.campaign AND m.place = c.place + 1
)
SELECT * EXCLUDE (place) FROM carried
"""

CATEGORY_MONTH_ROLLUP = f"""
SELECT ['category_month', 'category', 'month', 'total'][grouping(category, month_key) + 1] AS grain,
       category, month_key, count(DISTINCT campaign) AS campaigns,
       count(DISTINCT session_key) AS sessions,
       count(DISTINCT (campaign, session_key)) AS engagements
FROM {DATED_HITS} JOIN {CATEGORIES} USING (campaign) WHERE {IS_COUNTABLE}
GROUP BY CUBE (category, month_key) HAVING count(*) > 0
"""

MANUFACTURER_SCORECARD = f"""
WITH owned AS (
    SELECT *, (SELECT count(*) FROM {CAMPAIGN_SESSIONS} s WHERE s.campaign = g.campaign) AS delivery
    FROM {CAMPAIGN_TARGETS} g JOIN {MANUFACTURERS} USING (campaign)
    WHERE contracted_total > 0 AND manufacturer IS NOT NULL
)
SELECT manufacturer, count(*) AS campaigns,
       count(*) FILTER (delivery >= contracted_total) AS completed_campaigns,
       sum(contracted_total)::BIGINT AS contracted, sum(delivery)::BIGINT AS delivered,
       sum(least(delivery, contracted_total))::BIGINT AS delivered_in_contract,
       (SELECT count(DISTINCT session_key) FROM owned i JOIN {CAMPAIGN_SESSIONS} USING (campaign)
        WHERE i.manufacturer = o.manufacturer) AS unique_sessions
FROM owned o GROUP BY manufacturer
"""

TOP_SHORTFALLS = f"""
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY shortfall DESC, campaign)::INTEGER
           AS place,
       campaign, target, monthly_sessions, shortfall
FROM (
    SELECT campaign, target, count(DISTINCT session_key) FILTER ({IN_MONTH}) AS monthly_sessions,
           target - monthly_sessions AS shortfall
    FROM {CAMPAIGN_TARGETS} LEFT JOIN campaign_hits USING (campaign) GROUP BY campaign, target
) JOIN {CATEGORIES} USING (campaign)
WHERE shortfall > 0 AND {NOT_EXCLUDED} QUALIFY place <= 10
"""

MESSAGE_STREAM_DELIVERY = f"""
SELECT campaign, coalesce(stream_name, 'unknown') AS stream_name,
       count(DISTINCT session_key) AS lifetime_sessions,
       count(DISTINCT session_key) FILTER ({IN_MONTH}) AS monthly_sessions,
       lifetime_sessions / any_value(overall) AS share
FROM campaign_hits
JOIN (SELECT campaign, count(*) AS overall FROM {CAMPAIGN_SESSIONS} GROUP BY ALL) USING (campaign)
WHERE {IS_COUNTABLE} AND {IS_MONITORED} GROUP BY 1, 2
"""

MESSAGE_STREAM_PACING = f"""
WITH streams AS (
    SELECT campaign, coalesce(stream_name, 'unknown') AS stream_name,
           count(DISTINCT session_key) FILTER ({IN_MONTH_TO_DATE}) AS mtd_sessions,
           count(DISTINCT session_key) FILTER (datekey BETWEEN 20240111 AND 20240214)
               AS recent_sessions,
           greatest(sum(recent_sessions) OVER (PARTITION BY campaign), 1) AS total
    FROM campaign_hits WHERE {IS_COUNTABLE} GROUP BY 1, 2
),
owed AS (
    SELECT campaign, target,
           greatest(target::DOUBLE - count(DISTINCT session_key) FILTER ({IN_MONTH_TO_DATE}), 0)
               AS remaining
    FROM {CAMPAIGN_TARGETS} JOIN campaign_hits USING (campaign) GROUP BY campaign, target
),
settings AS (
    SELECT campaign, datediff_value, datediff_kind,
           bool_or(lower(trim(subscription_program, ' ')) IN ('1', 'true')
                   AND NOT contains(campaign, 'Survey Control'))
               OVER (PARTITION BY campaign)::VARCHAR AS subscription_program
    FROM {with_datediff("monitor_output", "datediffs")}
    QUALIFY row_number() OVER (
        PARTITION BY campaign ORDER BY datediff_value DESC NULLS LAST, datediff_kind DESC) = 1
),
paced AS (
    SELECT *, mtd_sessions + recent_sessions * 15 / 35 AS projected_sessions,
           if(target > 0, mtd_sessions + remaining * recent_sessions / total, NULL)
               AS stream_target,
           projected_sessions / nullif(stream_target, 0) * 100 AS projected_pct,
           if(target > 0 AND remaining = 0, 100, 0) AS mtd_pct
    FROM streams JOIN owed USING (campaign) JOIN settings USING (campaign)
)
SELECT campaign, stream_name, mtd_sessions, recent_sessions, stream_target, projected_sessions,
       projected_pct, datediff_value, proposed_datediff
FROM (SELECT *, {RESTRICTED_PROPOSAL}, {PROPOSED_DATEDIFF} FROM paced)
"""

CAMPAIGN_FLIGHTS = """
WITH edits AS (
    SELECT campaign, changed_ts, new_value IS DISTINCT FROM 'unassigned' AS opens
    FROM campaign_changes WHERE setting = 'assignment' AND changed_ts < TIMESTAMP '2024-02-15'
    QUALIFY row_number() OVER (PARTITION BY campaign, changed_ts ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM edits
    QUALIFY opens <> lag(opens, 1, false) OVER (PARTITION BY campaign ORDER BY changed_ts)
),
flights AS (
    SELECT campaign, ((row_number() OVER in_order + 1) // 2)::INTEGER AS flight_no,
           changed_ts AS start_ts, lead(changed_ts) OVER in_order AS end_ts
    FROM turns WINDOW in_order AS (PARTITION BY campaign ORDER BY changed_ts) QUALIFY opens
)
SELECT *, CASE WHEN end_ts IS NOT NULL THEN 'ended'
               WHEN last_hit_ts >= TIMESTAMP '2024-02-08' THEN 'running'
               WHEN start_ts >= TIMESTAMP '2024-02-08' THEN 'starting'
               ELSE 'stalled' END AS flight_status
FROM (
    SELECT f.*, count(DISTINCT session_key) AS sessions, max(hit_ts) AS last_hit_ts
    FROM flights f LEFT JOIN campaign_hits h ON h.campaign = f.campaign
         AND hit_ts >= start_ts AND hit_ts < coalesce(end_ts, TIMESTAMP '2024-02-15')
    GROUP BY ALL
)
"""
