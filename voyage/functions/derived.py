"""Rule-based passenger features as Spark column expressions.

Each rule is a generic builder (first matching pattern, bucket by bounds,
first character or default, equality flag) plus the passenger preset.  All of
them are built-in expressions, so they fuse into the scan's code-generated
stage and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title rules, tried in order; the first literal substring found wins.
# Matching is case-sensitive and the dot is literal, so "Mrs." does not
# contain "Mr." and a name holding both gives "Mr".
TITLE_RULES = (("Mr.", "Mr"), ("Mrs.", "Mrs"), ("Miss.", "Miss"))
TITLE_DEFAULT = "Other"

# Age bands: below 18 is Child, 18 up to below 65 Adult, anything else
# (65 and over, null, NaN) Elderly.
AGE_BANDS = ((18.0, "Child"), (65.0, "Adult"))
AGE_DEFAULT = "Elderly"

DECK_DEFAULT = "Unknown"

DERIVED_COLUMNS = ("Title", "FamilySize", "AgeGroup", "Deck", "IsAlone")


def label_by_pattern(
    text: Column, rules: Sequence[tuple[str, str]], default: str
) -> Column:
    """Label of the first rule whose literal substring occurs in ``text``."""
    expr = None
    for pattern, label in rules:
        cond = text.contains(pattern)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def group_size(*counts: Column) -> Column:
    """Sum of the member counts plus the passenger; null if any count is null."""
    total = F.lit(1)
    for c in counts:
        total = total + c
    return total


def bucket_label(value: Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first band whose upper bound exceeds ``value``.

    Bands are ``(upper_bound, label)`` in ascending order; the lower bound of a
    band is the previous band's upper bound.  Null and NaN fall to ``default``
    (Spark orders NaN above every number).
    """
    expr = None
    lower = None
    for upper, label in bands:
        cond = value < upper if lower is None else (value >= lower) & (value < upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        lower = upper
    return expr.otherwise(default)


def prefix_or_default(text: Column, default: str) -> Column:
    """First character (one code point) of ``text``; ``default`` when null."""
    return F.when(text.isNotNull(), F.substring(text, 1, 1)).otherwise(default)


def equals_flag(value: Column, target: int) -> Column:
    """1 when ``value`` equals ``target``, else 0 (null gives 0)."""
    return F.when(value == target, 1).otherwise(0)


# --- the passenger preset ---------------------------------------------------


def title(name: Column | str = "Name") -> Column:
    return label_by_pattern(F.col(name) if isinstance(name, str) else name, TITLE_RULES, TITLE_DEFAULT)


def family_size(sibsp: Column | str = "SibSp", parch: Column | str = "Parch") -> Column:
    return group_size(_c(sibsp), _c(parch))


def age_group(age: Column | str = "Age") -> Column:
    return bucket_label(_c(age), AGE_BANDS, AGE_DEFAULT)


def deck(cabin: Column | str = "Cabin") -> Column:
    return prefix_or_default(_c(cabin), DECK_DEFAULT)


def is_alone(size: Column | None = None) -> Column:
    return equals_flag(family_size() if size is None else size, 1)


def derived_columns() -> dict[str, Column]:
    """The five passenger features, in order, ready for ``withColumns``."""
    return {
        "Title": title(),
        "FamilySize": family_size(),
        "AgeGroup": age_group(),
        "Deck": deck(),
        "IsAlone": is_alone(),
    }


def clean_sex(sex: Column | str = "Sex") -> Column:
    """Sex trimmed and lower-cased; the model only accepts male and female."""
    return F.lower(F.trim(_c(sex)))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
