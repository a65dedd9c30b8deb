"""Identify minute columns and map them to activity groups by code prefix."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from tallyard.errors import InputError

PRIMARY_NEEDS = "primary_needs"
WORK = "work_activities"
OTHER = "other_activities"
GROUPS = (PRIMARY_NEEDS, WORK, OTHER)
NO_GROUP = "none"

MINUTES_PER_DAY = 1440

# Lengths of the column name prefixes that identify the category, subcategory and activity.
CATEGORY_LENGTH = 3
CODE_LENGTHS = (CATEGORY_LENGTH, 5, 7)

# Activity code prefixes of each group. Category t18 is travel, subdivided by its purpose.
_NEEDS_CODES = ("t01", "t03", "t11", "t1801", "t1803")
_WORK_CODES = ("t05", "t1805")
_OTHER_CODES = (
    "t02",
    "t04",
    "t06",
    "t07",
    "t08",
    "t09",
    "t10",
    "t12",
    "t13",
    "t14",
    "t15",
    "t16",
    "t18",
)


def minute_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns named ``t`` followed by six digits, sorted by activity code."""
    matches = sorted(name for name in columns if re.fullmatch("t[0-9]{6}", name))
    if not matches:
        raise InputError("the diaries have no minute columns")
    return matches


@dataclass(frozen=True)
class ActivityRules:
    """Code prefixes per activity group. If ``exclusive``, only the longest prefix match applies."""

    name: str
    prefixes: Mapping[str, tuple[str, ...]]
    exclusive: bool = True

    def groups_of(self, column: str) -> list[str]:
        """Return the activity groups that a minute column belongs to, if any."""
        matches = [
            (len(prefix), group)
            for group, prefixes in self.prefixes.items()
            for prefix in prefixes
            if column.startswith(prefix)
        ]
        selected_matches = sorted(matches)[-1:] if self.exclusive else matches
        return list(dict.fromkeys(group for _, group in selected_matches))

    def columns_of(self, group: str, columns: Iterable[str]) -> list[str]:
        """Return the minute columns in ``group``, raising ``InputError`` if there are none."""
        group_columns = [
            name for name in minute_columns(columns) if group in self.groups_of(name)
        ]
        if not group_columns:
            raise InputError(
                f"the diaries have no column for the activity group {group}"
            )
        return group_columns


DOCUMENTED_RULES = ActivityRules(
    "documented", {PRIMARY_NEEDS: _NEEDS_CODES, WORK: _WORK_CODES, OTHER: _OTHER_CODES}
)

# Legacy grouping, kept to reproduce earlier reports. All travel is "other", so commuting is
# excluded from work and travel for personal needs is double-counted.
AS_CODED_RULES = ActivityRules(
    "as_coded",
    {PRIMARY_NEEDS: _NEEDS_CODES, WORK: ("t05",), OTHER: _OTHER_CODES},
    exclusive=False,
)

RULE_SETS = {rules.name: rules for rules in (DOCUMENTED_RULES, AS_CODED_RULES)}
