"""Built-in text rules for triage, and normalization of externally supplied answers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaydesk.functions.text import trim_whitespace

# All support domains, and the default allowlist for automatic replies.
DOMAINS = ("Track and Trace", "Vessel Schedule", "Customs", "Invoice", "Other")
DEFAULT_ALLOWED_DOMAINS = ("Track and Trace", "Vessel Schedule")
FALLBACK_DOMAIN = "Other"

# Sentinel answer for a message with no shipment ID.
NO_ENTITY = "NONE"

# Keyword-to-domain mapping, in order of precedence.
DOMAIN_KEYWORDS = {
    "container": "Track and Trace",
    "vessel": "Vessel Schedule",
    "customs": "Customs",
    "invoice": "Invoice",
}

# Matches a container code, or a vessel name and number (ASCII only). The lookbehind and possessive quantifier
# don't affect the matches; they avoid rescanning a long run of uppercase letters from every position.
ENTITY_PATTERN = "[A-Za-z]{3}[0-9]{3}|(?<![A-Z])[A-Z]{3,}+ [0-9]{1,4}"

REPLY_OPENING = (
    "Hello,\n\nThank you for your message. This is the latest we have on your shipment:"
)
REPLY_CLOSING = "Kind regards,\nThe support desk"


def keyword_domain(text: Column) -> Column:
    """Return the domain of the highest-precedence keyword found anywhere in the text, ignoring ASCII case."""
    matches = [
        F.when(text.rlike(f"(?i){keyword}"), domain)
        for keyword, domain in DOMAIN_KEYWORDS.items()
    ]
    return F.coalesce(*matches, F.lit(FALLBACK_DOMAIN))


def first_entity(text: Column | str) -> Column:
    """Extract the first shipment ID from the text verbatim, or return null if there is none."""
    return F.regexp_substr(text, F.lit(ENTITY_PATTERN))


def all_entities(text: Column | str) -> Column:
    """Extract all non-overlapping shipment IDs from the text, in order of appearance."""
    return F.regexp_extract_all(text, F.lit(ENTITY_PATTERN), 0)


def clean_domain(answer: Column | str) -> Column:
    """Return the trimmed answer if it exactly matches a domain, otherwise ``Other``."""
    label = trim_whitespace(answer)
    return F.when(label.isin(*DOMAINS), label).otherwise(FALLBACK_DOMAIN)


def clean_entity(answer: Column | str) -> Column:
    """Return the trimmed answer, or null if it is empty or ``NONE`` (case-insensitive)."""
    entity_id = trim_whitespace(answer)
    return F.when(~F.upper(entity_id).isin(NO_ENTITY, ""), entity_id)


def format_entity_text(cells: Column, column_names: Sequence[str]) -> Column:
    """Format a sheet row as one ``Name: value`` line per non-empty cell."""
    lines = []
    for name in column_names:
        label = "ID" if name == "id" else name.replace("_", " ").capitalize()
        lines.append(
            F.when(cells[name] != "", F.concat(F.lit(f"{label}: "), cells[name]))
        )
    return F.concat_ws("\n", *lines)


def render_template_reply(cells: Column, column_names: Sequence[str]) -> Column:
    """Render a customer reply that lists every non-empty cell of a sheet row."""
    return F.concat_ws(
        "\n\n",
        F.lit(REPLY_OPENING),
        format_entity_text(cells, column_names),
        F.lit(REPLY_CLOSING),
    )
