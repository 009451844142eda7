"""DuckDB SQL equivalents of the forecasting jobs."""

from pacekeeper.plans.common_sql import (
    IS_CAMPAIGN_LEVEL,
    CAMPAIGN_TARGETS,
    IN_MONTH_TO_DATE,
)
from pacekeeper.plans.delivery_sql import DAILY_COUNTS, MONTHLY_COUNTS, days

_SNAPSHOTS = """(
    SELECT *, strftime(snapshot_date, '%Y%m')::INTEGER AS month_key FROM monitor_history
    WHERE campaign IS NOT NULL AND monitor_name IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY campaign, monitor_name, snapshot_date)
)"""

FIVE_WEEK_PROJECTION = f"""
SELECT campaign, target, coalesce(so_far, 0) AS mtd_sessions,
       mtd_sessions + coalesce(to_come, 0) AS projected_sessions,
       CASE WHEN target > 0 THEN projected_sessions / target * 100 END AS projected_pct
FROM {CAMPAIGN_TARGETS}
LEFT JOIN (SELECT campaign, count(DISTINCT session_key) AS so_far FROM campaign_hits
           WHERE {IN_MONTH_TO_DATE} GROUP BY campaign) USING (campaign)
LEFT JOIN (
    SELECT campaign, sum(sessions / 5) AS to_come
    FROM {DAILY_COUNTS} past
    JOIN {days("2024-02-15", "2024-02-29")} coming
      ON dayofweek(past.hit_date) = dayofweek(coming.hit_date)
    WHERE past.hit_date BETWEEN DATE '2024-01-11' AND DATE '2024-02-14' GROUP BY campaign
) USING (campaign)
"""

BUSINESS_HOUR_PACE = f"""
SELECT campaign, count(*) FILTER (weeks_back = 0) AS recent_sessions,
       count(*) FILTER (weeks_back > 0) / 5 AS usual_sessions,
       recent_sessions / nullif(usual_sessions, 0) AS pace
FROM {CAMPAIGN_TARGETS} LEFT JOIN (
    SELECT DISTINCT campaign, session_key, weeks_back
    FROM (SELECT *, hit_ts + to_weeks(weeks_back) AS moved
          FROM campaign_hits, range(6) r(weeks_back))
    WHERE session_key IS NOT NULL
      AND (moved >= TIMESTAMP '2024-02-13 15:00:00' AND moved < TIMESTAMP '2024-02-13 17:00:00'
        OR moved >= TIMESTAMP '2024-02-14 09:00:00' AND moved < TIMESTAMP '2024-02-14 17:00:00')
) USING (campaign)
GROUP BY campaign
"""

MONITOR_ACCURACY_BACKTEST = f"""
SELECT monitor_name, ((day(snapshot_date) - 1) // 7 + 1)::INTEGER AS week_of_month,
       count(*) AS forecasts, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       sum(abs(miss)) / nullif(sum(actual), 0) AS relative_error
FROM (
    SELECT *, coalesce(sessions, 0) AS actual, projected_engagements - actual AS miss
    FROM {_SNAPSHOTS} LEFT JOIN {MONTHLY_COUNTS} USING (campaign, month_key)
    WHERE isfinite(projected_engagements)
)
GROUP BY 1, 2
"""

MONITOR_DISAGREEMENT = f"""
SELECT campaign,
       max(projected_over_under_budget) FILTER (monitor_name = '10 bizhr, 5w avg') AS hour_ratio,
       max(projected_over_under_budget) FILTER (monitor_name = '7d, 5w avg') AS week_ratio,
       if(hour_ratio > week_ratio, 'speeding up', 'slowing down') AS trend
FROM monitor_output
WHERE campaign IS NOT NULL AND {IS_CAMPAIGN_LEVEL} AND NOT isnan(projected_over_under_budget)
GROUP BY campaign
HAVING hour_ratio < 1 AND week_ratio >= 1 OR week_ratio < 1 AND hour_ratio >= 1
"""

STATUS_TRANSITIONS = f"""
SELECT monitor_name, from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY monitor_name, from_status) AS share
FROM (
    SELECT monitor_name, coalesce(rate_classification, 'unknown') AS to_status,
           lag(to_status) OVER (PARTITION BY campaign, monitor_name ORDER BY snapshot_date)
               AS from_status
    FROM {_SNAPSHOTS}
)
WHERE from_status IS NOT NULL GROUP BY monitor_name, from_status, to_status
"""
