"""Helpers for player URLs, query strings and client IP addresses."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tourledger.functions.columns import ColumnOrName, as_column
from tourledger.functions.text import blank_to_null, first_match, trimmed

# A player page URL contains the slug followed by the id.
_PLAYER_LINK = "/players/([^/]+)/([^/]+)/"

UNKNOWN_CLIENT = "unknown"


def is_player_link(href: ColumnOrName) -> Column:
    """Check whether a URL points to a player page."""
    return F.rlike(href, F.lit(_PLAYER_LINK))


def link_slug(href: ColumnOrName) -> Column:
    """Extract the slug from a player page URL; return null for other URLs."""
    return first_match(href, _PLAYER_LINK, 1)


def link_id(href: ColumnOrName) -> Column:
    """Extract the player id from a player page URL; return null for other URLs."""
    return first_match(href, _PLAYER_LINK, 2)


def form_decode(text: ColumnOrName) -> Column:
    """Decode form-encoded text as browsers do: malformed escapes are preserved and invalid bytes become U+FFFD."""
    text = as_column(text)
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Browsers decode an encoded surrogate to three replacement characters, but the JVM emits only one.
    decoded = F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))
    return F.when(text.contains("%"), decoded).otherwise(
        F.replace(text, F.lit("+"), F.lit(" "))
    )


def _get_parameter(query: ColumnOrName, name: str, position: int) -> Column:
    normalized_query = F.regexp_replace(query, r"^\??", "&")
    name_pattern = "".join(
        f"(?:{re.escape(char)}|(?i:%{ord(char):02x}))" for char in name
    )
    values = F.regexp_extract_all(
        normalized_query, F.lit(rf"&{name_pattern}(?:=([^&]*+))?(?=&|\z)")
    )
    return form_decode(F.try_element_at(values, F.lit(position)))


def first_parameter(query: ColumnOrName, name: str) -> Column:
    """Return a query parameter's first decoded value, or null if absent. Matches how the chart page parses it."""
    return _get_parameter(query, name, 1)


def last_parameter(query: ColumnOrName, name: str) -> Column:
    """Return a query parameter's last decoded value, or null if absent. Matches how the service parses it."""
    return _get_parameter(query, name, -1)


def query_string(parameters: dict[str, Column]) -> Column:
    """Build a form-encoded query string from the non-null parameters, preserving their order."""
    return F.concat_ws(
        "&",
        *(
            F.concat(F.lit(f"{name}="), F.url_encode(value))
            for name, value in parameters.items()
        ),
    )


def client_key() -> Column:
    """Identify a request's client by the first forwarded IP, falling back to the peer IP and then 'unknown'."""
    forwarded_ip = trimmed(F.substring_index(blank_to_null("forwarded_for"), ",", 1))
    return F.coalesce(
        blank_to_null(F.coalesce(forwarded_ip, "peer_ip")), F.lit(UNKNOWN_CLIENT)
    )
