"""DuckDB SQL equivalents of the pacing reports."""

from pacekeeper.plans.common_sql import (
    IS_CAMPAIGN_LEVEL,
    IN_MONTH,
    MANUFACTURERS,
    NOT_EXCLUDED,
    round_half_even,
    nan_to_null,
    with_datediff,
)

IN_GROUP = (
    "category IN (SELECT category FROM category_groups WHERE lower(group_code) = 'cm')"
)

FORECAST_COLUMNS = f"""
    campaign, monitor_name, rate_classification AS status, delivery_target AS monthly_target,
    delivered_engagements AS mtd_engagements,
    {nan_to_null("projected_engagements")} AS month_projection,
    round({nan_to_null("projected_over_under_budget")} * 100 * 100) / 100 + 0.0 AS projected_pct,
    datediffs, condition_category AS category, total_engagements AS contracted_total,
    {nan_to_null("avg_target_per_month")} AS avg_target_per_month, notes,
    CASE WHEN contains(campaign, 'Survey Control')
           OR coalesce(replace(subscription_program, ' ', ''), '') = '' THEN 'False'
         ELSE subscription_program END AS subscription_program"""


def with_custom_targets(forecasts_query: str) -> str:
    """Build a query that applies custom targets to ``forecasts_query``."""
    recomputed_pct = round_half_even(
        "month_projection / nullif(custom_target, 0) * 100", 100
    )
    return f"""
    SELECT f.* REPLACE (
        coalesce(custom_target, monthly_target) AS monthly_target,
        CASE WHEN custom_target IS NULL THEN projected_pct ELSE {recomputed_pct} END AS projected_pct)
    FROM ({forecasts_query}) f LEFT JOIN custom_targets c ON c.campaign = f.campaign"""


def session_counts(hits_table: str) -> str:
    """Build a query that counts distinct lifetime and monthly sessions per campaign."""
    return f"""
    SELECT campaign, count(DISTINCT session_key) AS lifetime_sessions,
           CASE WHEN bool_or({IN_MONTH}) THEN count(DISTINCT session_key) FILTER ({IN_MONTH})
           END AS monthly_sessions
    FROM {hits_table} WHERE campaign IS NOT NULL GROUP BY campaign"""


def progress(sessions_col: str, target_col: str) -> str:
    """Build an expression for sessions as a percentage of a target, or 0 if sessions is null."""
    percent = round_half_even(f"{sessions_col} / nullif({target_col}, 0) * 100", 100)
    return f"CASE WHEN {sessions_col} IS NULL THEN 0 ELSE {percent} END"


REPORTABLE_FORECASTS = with_custom_targets(
    f"SELECT DISTINCT {FORECAST_COLUMNS} FROM monitor_output"
    f" WHERE {IS_CAMPAIGN_LEVEL} AND {NOT_EXCLUDED}"
)

_PACING_FORMULA = (
    "100 - (103 * (100 - datediff_value::DOUBLE)) / nullif(projected_pct, 0)"
)

RESTRICTED_PROPOSAL = f"""
    CASE WHEN datediff_value NOT IN (99, 999) THEN {round_half_even(_PACING_FORMULA, 10)} END AS raw_proposal,
    CASE WHEN raw_proposal > 100 THEN 99
         WHEN raw_proposal < 0 THEN 0
         WHEN raw_proposal = 100 THEN NULL
         WHEN datediff_value = 0 AND raw_proposal < 1 THEN NULL
         WHEN mtd_pct >= 100 AND contains(campaign, 'Survey Control') THEN NULL
         WHEN mtd_pct >= 100 AND datediff_kind IN ('none', 'single')
             THEN CASE WHEN datediff_value IN (99, 999) THEN NULL ELSE 999 END
         WHEN datediff_value = 0 AND raw_proposal <= 1 THEN NULL
         ELSE raw_proposal END AS restricted_proposal"""

PROPOSED_DATEDIFF = """
    CASE WHEN campaign IN (SELECT campaign FROM maxed_out)
           OR lower(trim(subscription_program, ' ')) IN ('1', 'true')
         THEN CASE WHEN datediff_value = 0 THEN NULL ELSE 0 END
         ELSE restricted_proposal END AS proposed_datediff"""


def report(category_predicate: str = "true", hit_test: str = "true") -> str:
    """Build a WITH clause defining ``monitoring``, ``totals``, ``proposals`` and ``guide``."""
    return f"""
WITH counts AS ({session_counts(f"(SELECT * FROM campaign_hits WHERE {hit_test})")}),
monitoring AS (
    SELECT * FROM ({REPORTABLE_FORECASTS}) WHERE campaign IN (SELECT campaign FROM counts) AND {category_predicate}
),
totals AS (
    SELECT DISTINCT campaign, a.contracted_total,
           {progress("lifetime_sessions", "a.contracted_total")} AS contract_pct,
           monthly_sessions, b.monthly_target,
           {progress("monthly_sessions", "b.monthly_target")} AS mtd_pct
    FROM monitoring a JOIN monitoring b USING (campaign) JOIN counts USING (campaign)
),
paired AS (
    SELECT monitoring.*, contract_pct, mtd_pct FROM monitoring JOIN totals USING (campaign)
    WHERE monitor_name = '10 bizhr, 5w avg'
),
proposals AS (
    SELECT *, {RESTRICTED_PROPOSAL}, {PROPOSED_DATEDIFF}
    FROM {with_datediff("paired", "datediffs")}
),
guide AS (
    SELECT campaign, manufacturer, category, subscription_program, contract_pct, datediff, status,
           mtd_pct, projected_pct, proposed_datediff, note, notes
    FROM proposals LEFT JOIN {MANUFACTURERS} USING (campaign)
                   LEFT JOIN campaign_notes USING (campaign)
)
"""


MONITORING_TABLE = f"{report()} SELECT * FROM monitoring"
PROJECTION_10_HOUR = f"{MONITORING_TABLE} WHERE monitor_name = '10 bizhr, 5w avg'"
PROJECTION_7_DAY = f"{MONITORING_TABLE} WHERE monitor_name = '7d, 5w avg'"
CAMPAIGN_TOTALS = f"{report()} SELECT * FROM totals"
QUICK_GUIDE = f"{report()} SELECT * FROM guide"
CATEGORY_REPORT_RUN = report("category = 'Cardiology'") + "SELECT * FROM guide"
GROUP_REPORT_RUN = f"{report(IN_GROUP)} SELECT * FROM guide"

MONITORING_REPORT_RUN = f"""{report()}
SELECT 'Campaign_Monitoring_20240215_080000' AS run_name, report, campaign,
       count(*) AS row_count, min(place) AS first_row
FROM (
    SELECT 'Quick Guide' AS report, campaign,
           row_number() OVER (ORDER BY category NULLS LAST, campaign) AS place
    FROM guide
    UNION ALL
    SELECT '10 Hour Projection', campaign, row_number() OVER (ORDER BY campaign)
    FROM monitoring WHERE monitor_name = '10 bizhr, 5w avg'
    UNION ALL
    SELECT '7 Day Projection', campaign, row_number() OVER (ORDER BY campaign)
    FROM monitoring WHERE monitor_name = '7d, 5w avg'
    UNION ALL
    SELECT 'Campaign Totals', campaign,
           row_number() OVER (ORDER BY contract_pct DESC NULLS LAST, campaign)
    FROM totals
)
GROUP BY report, campaign
"""
