"""Questionnaire specification.

Everything the analyses need to know about the questionnaire that is not in
the codebook tables lives here: which columns are export metadata, which
answer is the screener, who was asked what, and which variables play the role
of rating battery, priority picks, fulfilment ticks and segments.  The default
instance describes the customer-service chat bot survey; another survey with
the same shape only needs another ``Questionnaire``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

USER = "user"
NON_USER = "non_user"
NO_COHORT = "none"
EVERYONE = "all"


@dataclass(frozen=True)
class Questionnaire:
    """Static description of one questionnaire's layout and routing."""

    # Export metadata columns, in the order the typed table keeps them.
    meta_columns: tuple[str, ...] = (
        "export_file",
        "row_no",
        "survey_code",
        "respondent_ref",
        "submitted_at",
    )
    # Answer columns holding free text; they are copied, never parsed.
    text_columns: tuple[str, ...] = ("A502",)
    screener: str = "A101"
    user_code: float = 1.0
    non_user_code: float = 2.0
    # Questions put to every respondent, whatever the screener says.
    everyone: tuple[str, ...] = ("A101", "A601", "A602")
    # Multi-select batteries and the cohort each one is asked of.
    batteries: dict[str, str] = field(
        default_factory=lambda: {
            "A203": USER,
            "A301": USER,
            "A302": USER,
            "A305": USER,
            "A501": NON_USER,
        }
    )
    # Code of a ticked checkbox.
    tick_code: float = 2.0
    # Codes counted as the top box of the rating battery.
    top_codes: tuple[float, ...] = (1.0, 2.0)
    # Code whose meaning a blank cell takes, when that code is labelled.
    missing_code: float = -9.0
    missing_label: str = "Missing"
    # Codes that count as no answer, in every answer column.
    missing_codes: tuple[float, ...] = ()
    # Leave users without a segment value out of that segment's tests.
    drop_missing_level: bool = False
    # Folder of a typed responses table written earlier; analyses then read it
    # instead of parsing and de-duplicating the exports again.
    responses_path: str | None = None
    rating_battery: str = "A301"
    priority_battery: str = "A302"
    fulfilment_battery: str = "A305"
    reason_battery: str = "A501"
    # Batteries whose same-label options are summed and "other" options pooled.
    merged_batteries: tuple[str, ...] = ("A203", "A501")
    other_marker: str = "Andere"
    # Batteries profiled as plain multi-response tables in the report.
    report_batteries: tuple[str, ...] = ("A302", "A305")
    segments: tuple[str, ...] = ("A601", "A602", "A202")
    frequency_var: str = "A202"
    satisfaction_var: str = "A401"
    reuse_var: str = "A402"
    categorical_types: tuple[str, ...] = ("NOMINAL", "ORDINAL", "DICHOTOMOUS")

    def battery_of(self, column: str) -> str | None:
        """Battery prefix of an answer column, or None for a single question."""
        prefix = column.split("_", 1)[0]
        return prefix if "_" in column and prefix in self.batteries else None

    def asked_cohort(self, column: str) -> str:
        """Cohort a question is routed to: EVERYONE, USER or NON_USER."""
        if column in self.everyone:
            return EVERYONE
        battery = self.battery_of(column)
        if battery is not None:
            return self.batteries[battery]
        return USER

    def numeric_columns(self, columns: list[str]) -> list[str]:
        """Answer columns that are parsed as numbers, in export order."""
        return [
            c for c in columns if c not in self.meta_columns and c not in self.text_columns
        ]

    def items(self, columns: list[str], battery: str) -> list[str]:
        """Answer columns of one battery, in export order."""
        return [c for c in self.numeric_columns(columns) if self.battery_of(c) == battery]

    def single_questions(self, columns: list[str]) -> list[str]:
        """Numeric answer columns that are not battery members."""
        return [c for c in self.numeric_columns(columns) if "_" not in c]


DEFAULT = Questionnaire()
