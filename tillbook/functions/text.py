"""String normalization and search expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from tillbook.functions import ColumnOrName, as_column


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def title_case(text: ColumnOrName) -> Column:
    """Title-case each letter sequence: 'key-ACCOUNT' becomes 'Key-Account' (``initcap`` returns 'Key-account')."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = transform(
        tokens,
        lambda token: when(token.rlike(r"\A\p{L}"), initcap(token)).otherwise(token),
    )
    return array_join(capitalized, "")


def any_contains(columns: Iterable[ColumnOrName], text: str) -> Column:
    """Check whether any column contains ``text`` as a literal, case-insensitive substring."""
    search_term = lower(lit(text))
    return reduce(
        or_,
        (
            lower(as_column(column).cast("string")).contains(search_term)
            for column in columns
        ),
    )
