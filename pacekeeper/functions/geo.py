"""Parse pasted lists of ZIP and state codes, and format them as targeting rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns validate the format only, not whether the ZIP code or state exists.
ZIP_PATTERN = r"\p{Nd}{5}"
STATE_PATTERN = r"\p{L}{2}"

# The exact geographic rule format that the targeting system expects, the separator between its
# codes, and the error message shown to analysts when a list is rejected.
RULE_TEMPLATE = """\
(
        (
               ContainsAny(
                       PatientAnswer("Contact.CityStateZip"),
                               ", %s",
                       "|"
               )
        )
)"""
CODE_SEPARATOR = "|\n                               , "
REJECTION_TEMPLATE = (
    "Error: '%s' is not a valid 5-digit zip code or 2-letter state abbreviation."
)

# The lookbehind keeps matching linear-time on long runs of internal whitespace.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def split_tokens(raw: str = "raw") -> Column:
    """Split a comma-separated list into trimmed tokens, keeping empty ones."""
    tokens = F.split(F.coalesce(raw, F.lit("")), ",")
    return F.transform(tokens, lambda token: F.regexp_replace(token, _TRIM_PATTERN, ""))


def is_code(token: Column) -> Column:
    """Return true if a token matches the ZIP code or state code format."""
    return token.rlike(rf"\A(?:{ZIP_PATTERN}|{STATE_PATTERN})\z")


def is_state_code(token: Column) -> Column:
    """Return true if a token matches the state code format."""
    return token.rlike(rf"\A{STATE_PATTERN}\z")


def classify_token(token: Column) -> Column:
    """Classify a token as 'state', 'zip' or 'invalid'."""
    return (
        F.when(is_state_code(token), "state")
        .when(is_code(token), "zip")
        .otherwise("invalid")
    )


def first_invalid_position(tokens: Column) -> Column:
    """Return the 0-based position of the first invalid token, or null if all are valid."""
    position = F.array_position(F.transform(tokens, is_code), False)
    return (F.nullifzero(position) - 1).cast("int")


def build_targeting_rule(tokens: Column | str) -> Column:
    """Build a rule that matches addresses containing any of the codes, preserving code order."""
    return F.format_string(RULE_TEMPLATE, F.array_join(tokens, CODE_SEPARATOR))


def rejection_message(token: Column | str) -> Column:
    """Format the error message for a list rejected because of this token."""
    return F.format_string(REJECTION_TEMPLATE, token)


def extract_address_codes(address: str = "city_state_zip") -> Column:
    """Extract every code that would match an address, i.e. each one after a comma and a space.

    This lets Spark evaluate the rule's substring search as an equi-join.
    """
    return F.regexp_extract_all(address, F.lit(f", ({ZIP_PATTERN}|{STATE_PATTERN})"), 1)


def extract_address_state(address: str = "city_state_zip") -> Column:
    """Extract the uppercased state if only a ZIP code and punctuation follow it, otherwise null."""
    state = F.regexp_extract(address, r", *([A-Za-z]{2})[, \-0-9]*\z", 1)
    return F.nullif(F.upper(state), F.lit(""))
