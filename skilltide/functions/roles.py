"""Priority-ordered rules that classify a posting into a single role by its title."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_ROLE = "other"
ALL_ROLES = "All roles"


class RoleRule(NamedTuple):
    """A role and a regular expression that may match anywhere in a lowercased title."""

    rule_no: int
    role: str
    pattern: str

    def matches(self, title_lower: Column) -> Column:
        """Check whether the title matches. ``(?d)`` lets a dot match anything but a line feed."""
        return title_lower.rlike(f"(?d){self.pattern}")


# Default title rules, highest priority first. A role_rules table overrides them.
DEFAULT_RULES = (
    RoleRule(1, "data engineer", "data engineer|data engineering"),
    RoleRule(2, "ml engineer", "machine learning|ml engineer|mlops|ai engineer"),
    RoleRule(3, "data scientist", "data scientist|data science"),
    RoleRule(4, "data analyst", "data analyst|business analyst|analytics"),
    RoleRule(5, "backend engineer", "backend|back.end|software engineer|swe"),
    RoleRule(6, "frontend engineer", "frontend|front.end|ui engineer"),
    RoleRule(7, "devops", "devops|platform engineer|sre|infrastructure"),
    RoleRule(8, "fullstack", "full.?stack"),
)


@dataclass(frozen=True)
class RoleRules:
    """Rules in priority order. Word boundaries are ignored, so ``swe`` also matches "Swedish"."""

    rules: tuple[RoleRule, ...] = DEFAULT_RULES

    @property
    def roles(self) -> list[str]:
        """All roles that can be assigned to a title, sorted."""
        return sorted({rule.role for rule in self.rules} | {OTHER_ROLE})

    def classify(self, title: Column | str) -> Column:
        """Return the role of the first rule that matches ``title``, or ``other`` if none does."""
        title_lower = F.lower(title)
        cases = [F.when(rule.matches(title_lower), rule.role) for rule in self.rules]
        return F.coalesce(*cases, F.lit(OTHER_ROLE))

    def matching_rules(self, title_lower: Column) -> Column:
        """Return the numbers of all matching rules, highest priority first."""
        rule_numbers = [
            F.when(rule.matches(title_lower), rule.rule_no) for rule in self.rules
        ]
        return F.array_compact(F.array(*rule_numbers).cast("array<bigint>"))
