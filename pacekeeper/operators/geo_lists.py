"""Validate geographic lists and render them as rules. Each list is one row, so neither step shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions import geo


def validate_lists(geo_lists: DataFrame) -> DataFrame:
    """Add each list's ``tokens`` and the ``bad_position`` of its first invalid token."""
    return geo_lists.withColumn("tokens", geo.split_tokens()).withColumn(
        "bad_position", geo.first_invalid_position(F.col("tokens"))
    )


def filter_valid_lists(geo_lists: DataFrame) -> DataFrame:
    """Keep the lists whose ``tokens`` are all valid codes. One invalid token rejects the list."""
    return validate_lists(geo_lists).filter(F.col("bad_position").isNull())


def explode_list_tokens(geo_lists: DataFrame) -> DataFrame:
    """Explode each list into one row per ``token``, with its 0-based ``pos``."""
    return geo_lists.select(
        "list_id", F.posexplode(geo.split_tokens()).alias("pos", "token")
    )


def with_token_kind(tokens: DataFrame) -> DataFrame:
    """Add each token's ``kind``: 'zip', 'state' or 'invalid'."""
    return tokens.withColumn("kind", geo.classify_token(F.col("token")))


def rules(geo_lists: DataFrame) -> DataFrame:
    """Return each valid list's targeting ``rule`` and number of ``tokens``."""
    return filter_valid_lists(geo_lists).select(
        "list_id",
        F.size("tokens").alias("tokens"),
        geo.build_targeting_rule("tokens").alias("rule"),
    )


def rejections(geo_lists: DataFrame) -> DataFrame:
    """Return each invalid list's number of ``tokens``, first invalid token and error ``message``."""
    invalid_token = F.get("tokens", "bad_position")
    return (
        validate_lists(geo_lists)
        .filter(F.col("bad_position").isNotNull())
        .select(
            "list_id",
            F.size("tokens").alias("tokens"),
            F.col("bad_position").alias("pos"),
            invalid_token.alias("token"),
            geo.rejection_message(invalid_token).alias("message"),
        )
    )


def get_list_codes(geo_lists: DataFrame) -> DataFrame:
    """Return one row per valid list and distinct ``code``, with the list's campaign."""
    codes = F.explode(F.array_distinct("tokens")).alias("code")
    return filter_valid_lists(geo_lists).select("list_id", "campaign", codes)


def get_campaign_codes(geo_lists: DataFrame) -> DataFrame:
    """Return one row per campaign and distinct ``code`` across its valid lists."""
    return get_list_codes(geo_lists).select("campaign", "code").dropna().distinct()
