"""Sorting and formatting of maturities and series names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    concat,
    length,
    lit,
    lower,
    split,
    substring,
    transform,
    upper,
)

from tenorline.conventions import STANDARD_TENORS, Tenor


def label_rank(label: Column, known_labels: Sequence[str]) -> Column:
    """Return the 1-based position of ``label`` in ``known_labels``. Unknown labels tie for last."""
    return array_position(array(*map(lit, known_labels), label), label).cast("int")


def tenor_rank(maturity: Column, tenors: Sequence[Tenor] = STANDARD_TENORS) -> Column:
    """Return a sort key that orders maturities from shortest to longest, with unknown ones last."""
    return label_rank(maturity, [tenor.maturity for tenor in tenors])


def format_heading(name: Column) -> Column:
    """Format a series name as a report heading: ``fed_funds`` becomes ``Fed Funds``."""

    def capitalize(word: Column) -> Column:
        rest = substring(word, 2, length(word))
        return concat(upper(substring(word, 1, 1)), lower(rest))

    return array_join(transform(split(name, "[_ ]"), capitalize), " ")
