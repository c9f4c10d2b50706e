"""Condition column names and their keys.

Source A spells a condition ``BD_MEDI__CPRD_ATRIAL_FIBRILLATION__2`` and source B
``BD_MEDI__CPRDAURUM_ATRIALFIBRILLATION__1``; both reduce to the key
``ATRIALFIBRILLATION``, which is how the two sources and the condition map meet.
"""

from __future__ import annotations

import re

# Prefix of a condition (first recorded date) column in a raw extract.
CONDITION_PREFIX = "BD_MEDI__"
# Prefixes of extract columns that the rate work never uses: code counts and other fields.
UNUSED_PREFIXES = ("B_MEDI__", "B__")
# Source prefixes of condition names: source B first, as "CPRD_" is a prefix of neither.
SOURCE_B_PREFIX = "CPRDAURUM_"
SOURCE_A_PREFIX = "CPRD_"

_OCCURRENCE = re.compile(r"__[0-9]+$")


def strip_occurrence(name: str) -> str:
    """Remove a trailing ``__<digits>`` occurrence suffix."""
    return _OCCURRENCE.sub("", name)


def condition_key(name: str) -> str:
    """Key of a condition name, independent of source, suffix, underscores and case.

    Remove surrounding white space, a trailing ``__<digits>``, a leading ``BD_MEDI__``,
    then a leading ``CPRDAURUM_`` or else ``CPRD_``, then every underscore; upper-case.
    """
    s = strip_occurrence((name or "").strip()).upper()
    if s.startswith(CONDITION_PREFIX):
        s = s[len(CONDITION_PREFIX):]
    if s.startswith(SOURCE_B_PREFIX):
        s = s[len(SOURCE_B_PREFIX):]
    elif s.startswith(SOURCE_A_PREFIX):
        s = s[len(SOURCE_A_PREFIX):]
    return s.replace("_", "")


def bare_name(name: str) -> str:
    """Condition name without ``BD_MEDI__``, source prefix or occurrence suffix, case kept."""
    s = strip_occurrence(name.strip())
    if s.upper().startswith(CONDITION_PREFIX):
        s = s[len(CONDITION_PREFIX):]
    up = s.upper()
    if up.startswith(SOURCE_B_PREFIX):
        s = s[len(SOURCE_B_PREFIX):]
    elif up.startswith(SOURCE_A_PREFIX):
        s = s[len(SOURCE_A_PREFIX):]
    return s


def is_condition_column(name: str) -> bool:
    return name.startswith(CONDITION_PREFIX)


def quote(name: str) -> str:
    """Backtick-quote a column name for use in expressions."""
    return "`" + name.replace("`", "``") + "`"
