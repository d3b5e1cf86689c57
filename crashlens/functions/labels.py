"""Predicates and conversions over the text labels of the crash tables.

All comparisons are exact: case and spaces matter, as the delivered labels
are compared as stored. SQL three-valued logic applies, so a NULL label never
satisfies a comparison or a negated list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence classes that do not count as a valid licence in the hit-and-run analyses.
INVALID_LICENCE_CLASSES = ("OTHER/OUT OF STATE", "UNKNOWN", "UNLICENSED")

# Ethnicity labels that carry no information for the body-style analysis.
UNINFORMATIVE_ETHNICITIES = ("NA", "UNKNOWN", "OTHER")

# Body-style labels that carry no information; labels starting with OTHER are excluded too.
UNINFORMATIVE_BODY_STYLES = ("NA", "UNKNOWN", "NOT REPORTED")

# Placeholder labels counted by the data-quality profile.
PLACEHOLDERS = ("NA", "UNKNOWN", "NOT REPORTED")

# A vehicle number: 17 digits or capital letters other than I, O and Q.
VALID_VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_all(c: str | Column, *parts: str) -> Column:
    """True when the text contains every one of ``parts``, in any position."""
    expr = None
    for p in parts:
        term = col(c).contains(p)
        expr = term if expr is None else (expr & term)
    return expr


def first_number(c: str | Column) -> Column:
    """The first run of digits 0-9 in a label as an int; NULL when there is none."""
    digits = F.regexp_extract(col(c), "[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def has_valid_licence(c: str | Column = "DRVR_LIC_CLS_ID") -> Column:
    """Licence class present and not one of the invalid classes (NULL -> NULL)."""
    return col(c).isNotNull() & ~col(c).isin(*INVALID_LICENCE_CLASSES)


def is_licensed(c: str | Column = "DRVR_LIC_CLS_ID") -> Column:
    """Looser licence test of the speeding analysis: present and not UNLICENSED."""
    return col(c).isNotNull() & (col(c) != "UNLICENSED")


def informative_ethnicity(c: str | Column = "PRSN_ETHNICITY_ID") -> Column:
    return col(c).isNotNull() & ~col(c).isin(*UNINFORMATIVE_ETHNICITIES)


def informative_body_style(c: str | Column = "VEH_BODY_STYL_ID") -> Column:
    return (col(c).isNotNull() & ~col(c).isin(*UNINFORMATIVE_BODY_STYLES)
            & ~col(c).startswith("OTHER"))


def is_motorcycle(c: str | Column = "VEH_BODY_STYL_ID") -> Column:
    """Body style mentions MOTORCYCLE in that case, anywhere in the label."""
    return col(c).contains("MOTORCYCLE")


def is_valid_vin(c: str | Column = "VIN") -> Column:
    return col(c).rlike(VALID_VIN_PATTERN)


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


# Trailing additions to a charge text that do not change the offence: a
# citation number, a parenthetical place, a supplement reference, a repeat
# marker, a unit reference, or a narrative of ';'-separated remarks.
CHARGE_SUFFIX_PATTERN = (
    r"( #[0-9]+| \(.*\)| - SEE SUPPL\.?|, [0-9]+(ST|ND|RD|TH) OFFENSE| UNIT [0-9]+"
    r"| - ([A-Z0-9 ]+; )+[A-Z0-9 ]+)$"
)


def charge_offence(c: str | Column = "CHARGE") -> Column:
    """The offence named by a charge text, with its spelling variants folded.

    Upper case, outer spaces removed, the quoted part of '"..." PER OFFICER'
    taken, no-break spaces and en dashes made plain, trailing additions
    (CHARGE_SUFFIX_PATTERN) dropped and inner runs of spaces collapsed.
    NULL stays NULL.
    """
    text = F.upper(F.trim(col(c)))
    quoted = F.regexp_extract(text, r'^"([^"]*)"', 1)
    text = F.when(quoted != "", quoted).otherwise(text)
    text = F.translate(text, " –", " -")
    text = F.regexp_replace(text, CHARGE_SUFFIX_PATTERN, "")
    return F.trim(F.regexp_replace(text, r"\s+", " "))
