"""Text rules of the warehouse: code clean-up, tag folding and number parsing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trailing_digits(c) -> Column:
    """The trailing run of digits without leading zeros: ``A1-007``→``7``, ``000``→``0``, ``12X``→``''``.

    NULL stays NULL.
    """
    run = F.regexp_extract(_col(c), r"([0-9]+)$", 1)
    stripped = F.regexp_replace(run, r"^0+", "")
    return F.when(run == "", F.lit("")).when(stripped == "", F.lit("0")).otherwise(stripped)


#: Suffixes of setpoint and limit tags folded into one value tag.
TAG_SUFFIXES = ("_set", "_min", "_max")
#: Words removed from attribute descriptions before folding.
DESCRIPTION_LIMIT_WORDS = (" MAX", " MIN")


def fold_tag(c) -> Column:
    """Every ``_set``, ``_min`` and ``_max`` becomes ``_val`` (case-sensitive, anywhere)."""
    return F.regexp_replace(_col(c), "_set|_min|_max", "_val")


def fold_description(c) -> Column:
    """Drop every `` MAX`` and `` MIN``, then fold tags: ``TEMP MAXIMA`` gives ``TEMPIMA``."""
    return fold_tag(F.regexp_replace(_col(c), " MAX| MIN", ""))


#: Attribute classes by tag: SQL LIKE patterns in priority order, then the default.
ATTRIBUTE_CLASS_RULES = (("%_bin%", "categórico"), ("%_ana%", "continua"), ("%_int%", "discreto"))
ATTRIBUTE_CLASS_DEFAULT = "Sem registro"


def classify_by_pattern(c, rules: Sequence[tuple[str, str]] = ATTRIBUTE_CLASS_RULES,
                        default: str = ATTRIBUTE_CLASS_DEFAULT) -> Column:
    """First matching SQL ``LIKE`` wins (``_`` matches any one character); NULL gets the default."""
    col = _col(c)
    out = None
    for pattern, label in rules:
        cond = col.like(pattern)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def recode(c, mapping: Mapping[str, str], default) -> Column:
    """Exact-match value mapping with a default (a literal or a Column)."""
    col = _col(c)
    out = None
    for k, v in mapping.items():
        out = F.when(col == k, F.lit(v)) if out is None else out.when(col == k, F.lit(v))
    dflt = default if isinstance(default, Column) else F.lit(default)
    return out.otherwise(dflt)


#: Employee status: the source flag → the warehouse label; anything else is ''.
EMPLOYEE_STATUS = {"SIM": "ATIVO", "NAO": "INATIVO"}


def employee_status(c) -> Column:
    return recode(c, EMPLOYEE_STATUS, "")


def counts_against_oee(c) -> Column:
    """``S`` when the stop reason discounts production (exactly ``SIM``), else ``N``."""
    return F.when(_col(c) == "SIM", F.lit("S")).otherwise(F.lit("N"))


def prefix_label(c, prefix: str = "RG ") -> Column:
    """``prefix`` + code; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(c))


_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def decimal_comma_number(c) -> Column:
    """Reading values: trim spaces, ``,`` → ``.``, read as a decimal; other text is NULL."""
    s = F.replace(F.trim(_col(c)), F.lit(","), F.lit("."))
    return F.when(s.rlike(_DECIMAL_PATTERN), s.cast("double"))


#: Exact type for quantities sent as decimal text, so sums (and ties between them) are exact.
QUANTITY_TYPE = "decimal(38,9)"


def grouped_decimal_number(c, exact: bool = False) -> Column:
    """Quantities such as ``1.234,5``: trim spaces, drop ``.``, ``,`` → ``.``; other text is NULL.

    With ``exact`` the value is a decimal, for sums that must not depend on
    the order in which partial sums meet.
    """
    s = F.replace(F.replace(F.trim(_col(c)), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(s.rlike(_DECIMAL_PATTERN), s.try_cast(QUANTITY_TYPE) if exact else s.cast("double"))


def entity_name(c) -> Column:
    """``dw_help_chain`` → ``HelpChain``: drop a leading ``dw_``, then PascalCase the parts."""
    rest = F.regexp_replace(_col(c), r"^dw_", "")
    parts = F.split(rest, "_")
    cap = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 20))))
    return F.array_join(cap, "")
