"""Pieces of DuckDB SQL that several of the ``*_sql`` modules use.

Each of those modules restates the jobs beside it as plainly as SQL allows, for the default
reporting calendar and with no regard for scale. A constant is named after its job, and the tests
hold the job to it.
"""

HIT_DATE = """(CASE WHEN datekey BETWEEN 10000000 AND 99999999
    THEN try_strptime(datekey::VARCHAR, '%Y%m%d')::DATE END)"""

DATED_HITS = f"""(
    SELECT *, (datekey // 100)::INTEGER AS month_key
    FROM (SELECT *, {HIT_DATE} AS hit_date FROM campaign_hits) WHERE hit_date IS NOT NULL
)"""

IS_COUNTABLE = "campaign IS NOT NULL AND session_key IS NOT NULL"
IN_MONTH = "datekey BETWEEN 20240201 AND 20240229"
IN_MONTH_TO_DATE = "datekey BETWEEN 20240201 AND 20240214"
IS_MONITORED = "campaign IN (SELECT campaign FROM monitor_output)"
NOT_EXCLUDED = (
    "NOT coalesce(campaign IN (SELECT campaign FROM excluded_campaigns), false)"
)

IS_CAMPAIGN_LEVEL = """
    (lower(stream_level_projection) = 'false' OR lower(rate_level_projection) = 'false')"""

CAMPAIGN_SESSIONS = (
    f"(SELECT DISTINCT campaign, session_key FROM campaign_hits WHERE {IS_COUNTABLE})"
)

CAMPAIGN_TARGETS = """(
    SELECT campaign, coalesce(max(custom_target), max(delivery_target)) AS target,
           max(total_engagements) AS contracted_total
    FROM monitor_output LEFT JOIN custom_targets USING (campaign)
    WHERE campaign IS NOT NULL GROUP BY campaign
)"""

CATEGORIES = """(
    SELECT DISTINCT campaign, condition_category AS category FROM monitor_output
    WHERE campaign IS NOT NULL AND condition_category IS NOT NULL
)"""

MANUFACTURERS = """(
    SELECT DISTINCT campaign, label_name AS manufacturer FROM campaign_labels
    WHERE label_category = 'Manufacturer'
)"""

# Groups: everything before the threshold, the modulus, the comparison and the threshold.
CLAUSE_PATTERN = (
    r"""'(DateDiffDays\(PatientAnswer\("Required.DateOfBirth"\), GetDate\(\)\)"""
    r"""%(\d+)[\s\v]*([<>]=?)[\s\v]*)(\d+)'"""
)


def round_half_even(value: str, scale: int) -> str:
    """Round to a multiple of ``1 / scale`` with ties to even."""
    return f"(round_even(({value}) * {scale}, 0) / {scale} + 0.0)"


def nan_to_null(column: str) -> str:
    """The column with null in place of NaN."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def with_datediff(rows: str, rule: str) -> str:
    """``rows`` with the parts of the clauses in ``rule`` and the three readings of them."""
    return f"""(
    SELECT *,
        CASE WHEN len(thresholds) = 0 THEN 'none' WHEN len(thresholds) = 1 THEN 'single'
             WHEN len(list_distinct(thresholds)) = 1 THEN 'repeated' ELSE 'conflict'
        END AS datediff_kind,
        CASE datediff_kind WHEN 'none' THEN '0' WHEN 'repeated' THEN thresholds[1]
             WHEN 'single' THEN coalesce(nullif(ltrim(thresholds[1], '0'), ''), '0')
             ELSE 'multiple datediffs'
        END AS datediff,
        try_cast(datediff AS BIGINT) AS datediff_value
    FROM (
        SELECT *, regexp_extract_all(coalesce({rule}, ''), {CLAUSE_PATTERN}, 2) AS moduli,
                  regexp_extract_all(coalesce({rule}, ''), {CLAUSE_PATTERN}, 3) AS comparisons,
                  regexp_extract_all(coalesce({rule}, ''), {CLAUSE_PATTERN}, 4) AS thresholds
        FROM {rows}
    )
)"""
