"""Parse dimensions from a sample's label string, formatted as ``|key:value|,|key:value|``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match the closing pipe with a lookahead, since it may also open the next pair.
_LABEL_PAIR_PATTERN = r"\|([^|:]+):([^|]*)(?=\|)"


def label(key: str, labels: Column | str = "labels") -> Column:
    """Extract the first value of ``key``, which may be empty, or null if missing or truncated."""
    # Capturing the closing pipe distinguishes an empty value from no match in a single search.
    value_with_pipe = F.regexp_extract(labels, rf"\|{re.escape(key)}:([^|]*\|)", 1)
    return F.substring_index(F.nullif(value_with_pipe, F.lit("")), "|", 1)


def extract_region(key: str, zone: Column, labels: Column | str = "labels") -> Column:
    """Extract the region from ``zone``, the value of label ``key``: the text before its second dash.

    If the zone has fewer dashes, the match extends into the following labels. This behaviour is
    preserved because stored baselines are keyed by regions parsed that way.
    """
    prefix = F.substring_index(zone, "-", 2)
    fallback = F.regexp_extract(
        labels, rf"\|{re.escape(key)}:([^-]*+-[^-]*+)-[^|]*+\|", 1
    )
    return F.when(prefix != zone, prefix).otherwise(F.nullif(fallback, F.lit("")))


def label_keys(labels: Column | str = "labels") -> Column:
    """Extract the keys of all complete pairs in order, including duplicates."""
    return F.regexp_extract_all(labels, F.lit(_LABEL_PAIR_PATTERN), 1)


def label_values(labels: Column | str = "labels") -> Column:
    """Extract the values corresponding to `label_keys`."""
    return F.regexp_extract_all(labels, F.lit(_LABEL_PAIR_PATTERN), 2)
