"""Normalize and compare IDs and labels. Trimming removes spaces only; tabs are preserved."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    substring,
    trim,
    upper,
    when,
    xxhash64,
)

_MAX_FOLDER_LABEL_LENGTH = 60


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def collated(text: Column | str) -> Column:
    """Right-trim and upper-case text to mimic a case-insensitive collation. Leading spaces are kept."""
    return upper(rtrim(text))


def normalized(text: Column | str) -> Column:
    """Trim and upper-case text, preserving empty strings."""
    return upper(trim(text))


def cleaned(text: Column | str) -> Column:
    """Apply ``normalized`` and convert empty strings to null."""
    return nullif(normalized(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether text is null, empty or only spaces. The result is never null."""
    return coalesce(trim(text), lit("")) == ""


def values_differ(left: Column | str, right: Column | str) -> Column:
    """Return whether two values differ after normalization. Null if either is blank."""
    return cleaned(left) != cleaned(right)


def matches_filter(
    text: Column | str,
    allowed_values: Iterable[str] | None,
    normalizer: Callable[[Column | str], Column] = normalized,
) -> Column:
    """Build a dashboard filter predicate: text is in ``allowed_values``. ``None`` matches every row."""
    if allowed_values is None:
        return lit(True)
    return normalizer(text).isin([normalizer(lit(value)) for value in allowed_values])


def format_message(template: str, *values: Column | str) -> Column:
    """Fill each ``{}`` in ``template`` with the next column, rendering nulls as empty strings."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [as_column(value).cast("string"), lit(literal)]
    return concat_ws("", *parts)


def folder_label(text: Column | str) -> Column:
    """Convert a value to a short, filesystem-safe directory name. Null becomes ``none``.

    Short upper-case alphanumeric values are kept, with spaces replaced by underscores. Other values
    are sanitized, truncated and given a hash suffix to avoid directory name collisions.
    """
    value = as_column(text).cast("string")
    sanitized = substring(
        regexp_replace(value, "[^A-Z0-9]", "_"), 1, _MAX_FOLDER_LABEL_LENGTH
    )
    return (
        when(value.isNull(), "none")
        .when(value.rlike(rf"^[A-Z0-9 ]{{1,{_MAX_FOLDER_LABEL_LENGTH}}}\z"), sanitized)
        .otherwise(concat_ws("-", sanitized, F.hex(xxhash64(value))))
    )
