"""Column expressions that interpret campaign names and campaign and forecast flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse labels for the two reported monitors, control groups and manufacturers.
TEN_HOUR_MONITOR = "10 bizhr, 5w avg"
SEVEN_DAY_MONITOR = "7d, 5w avg"
SURVEY_CONTROL = "Survey Control"
MANUFACTURER_LABEL = "Manufacturer"

CONTROL_SUFFIX = f" {SURVEY_CONTROL}"


def is_campaign_level() -> Column:
    """Return True for campaign-level forecasts: either level flag is 'false' (case-insensitive)."""
    false_pattern = r"(?i)\Afalse\z"
    stream_level = F.col("stream_level_projection")
    rate_level = F.col("rate_level_projection")
    return stream_level.rlike(false_pattern) | rate_level.rlike(false_pattern)


def is_survey_control(campaign_col: str = "campaign") -> Column:
    """Return True if the campaign name contains the survey control label."""
    return F.col(campaign_col).contains(SURVEY_CONTROL)


def has_control_suffix(campaign_col: str = "campaign") -> Column:
    """Return True if the campaign name ends with the control group suffix."""
    return F.col(campaign_col).endswith(CONTROL_SUFFIX)


def base_campaign(campaign_col: str = "campaign") -> Column:
    """Strip the control group suffix from a campaign name, leaving other names unchanged."""
    base_name = F.left(campaign_col, F.length(campaign_col) - len(CONTROL_SUFFIX))
    return F.when(has_control_suffix(campaign_col), base_name).otherwise(
        F.col(campaign_col)
    )


def control_campaign(base_col: str) -> Column:
    """Return the name of a campaign's control group."""
    return F.concat(base_col, F.lit(CONTROL_SUFFIX)).alias("control_campaign")


def subscription_flag(flag_col: str = "subscription_program") -> Column:
    """Return 'False' for a control group or a blank flag, and the stored flag otherwise."""
    use_stored_flag = (F.rtrim(flag_col) != "") & ~is_survey_control().eqNullSafe(True)
    return F.when(use_stored_flag, F.col(flag_col)).otherwise("False")


def is_subscription(flag_col: str = "subscription_program") -> Column:
    """Return True if the flag is '1' or 'true', ignoring case and surrounding spaces."""
    return F.col(flag_col).rlike(r"(?i)\A *(?:1|true) *\z")


def normalize_campaign_name(campaign_col: str = "campaign") -> Column:
    """Lowercase and trim the campaign name, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(campaign_col)), " {2,}", " ")
