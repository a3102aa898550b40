"""Column roles chosen by name, and the format rules applied to them.

A column's name decides which checks it gets: an e-mail rule, a phone rule,
whether it is an identifier (ignored when looking for repeated rows) and
whether its text holds dates.  ``Roles`` states them instead of guessing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed address: something, one '@', something, a dot, something.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"
# A phone value must hold a run of at least seven ASCII digits somewhere.
PHONE_PATTERN = r"[0-9]{7}"

# Name fragments (matched in the lowercased name) that give a column a role.
EMAIL_HINTS = ("email",)
PHONE_HINTS = ("phone", "mobile")
ID_HINTS = ("id", "key", "uuid", "identifier")
DATE_HINTS = ("date", "dt", "time", "timestamp")

# Cell texts that mean "missing" once stripped and lowercased.
MISSING_TOKENS = ("na", "n/a", "null", "-", "?", "unknown", "none", "nan", "")

# Exact cell texts that a headed CSV reader turns into nulls.
CSV_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Text that reads as a number, once thousands separators are removed.
NUMERIC_TEXT_PATTERN = r"^[-+]?[0-9]+(\.[0-9]+)?$"

# Weights of the overall quality score.
SCORE_WEIGHTS = {
    "completeness_score": 0.40,
    "validity_score": 0.20,
    "duplicate_score": 0.15,
    "uniqueness_score": 0.15,
    "consistency_score": 0.10,
}
CONSISTENCY_PENALTY = 5.0


def _has(name: str, hints: tuple[str, ...]) -> bool:
    low = name.lower()
    return any(h in low for h in hints)


def is_email_column(name: str, hints: tuple[str, ...] = EMAIL_HINTS) -> bool:
    return _has(name, hints)


def is_phone_column(name: str, hints: tuple[str, ...] = PHONE_HINTS) -> bool:
    return _has(name, hints)


def is_date_column(name: str, hints: tuple[str, ...] = DATE_HINTS) -> bool:
    return _has(name, hints)


def hint_sql(name_col: Column, hints: tuple[str, ...]) -> Column:
    """The same name test as a Column, for names held in data."""
    low = F.lower(name_col)
    cond = F.lit(False)
    for h in hints:
        cond = cond | F.contains(low, F.lit(h))
    return cond


@dataclass(frozen=True)
class Roles:
    """Which columns hold e-mail addresses, phone numbers and ids.

    A list of names decides a role alone, compared exactly; names that a table
    lacks do no harm. None guesses the role from fragments of the name.
    """

    email: Sequence[str] | None = None
    phone: Sequence[str] | None = None
    id: Sequence[str] | None = None

    def _of(self, role: str) -> tuple[Sequence[str] | None, tuple[str, ...]]:
        return getattr(self, role), {"email": EMAIL_HINTS, "phone": PHONE_HINTS, "id": ID_HINTS}[role]

    def has(self, role: str, name: str) -> bool:
        stated, hints = self._of(role)
        return _has(name, hints) if stated is None else name in stated

    def column(self, role: str, name: Column) -> Column:
        """The same test for names held in data."""
        stated, hints = self._of(role)
        return hint_sql(name, hints) if stated is None else name.isin(list(stated))

    def checks(self, name: str) -> list[str]:
        """Names of the format checks a column gets, in report order."""
        return [f"{role}_format" for role in ("email", "phone") if self.has(role, name)]


#: Every role guessed from the column's name.
GUESSED = Roles()


def email_invalid(text: Column, nulls_invalid: bool = True) -> Column:
    """Failure of the e-mail rule on a text cell.  Empty text passes."""
    bad = (text != F.lit("")) & ~text.rlike(EMAIL_PATTERN)
    if nulls_invalid:
        return text.isNull() | bad
    return text.isNotNull() & bad


def phone_invalid(text: Column, nulls_invalid: bool = True) -> Column:
    """Failure of the phone rule on a text cell.  Empty text passes."""
    bad = (text != F.lit("")) & ~text.rlike(PHONE_PATTERN)
    if nulls_invalid:
        return text.isNull() | bad
    return text.isNotNull() & bad


RULE_PREDICATES = {"email_format": email_invalid, "phone_format": phone_invalid}
