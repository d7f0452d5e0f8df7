"""Non-obvious business rules for the published tables.

The defaults keep results comparable with previously published figures. Each can be overridden per run.
"""

from dataclasses import dataclass

ORDER_REFUND_WORDS = ("yes",)
SKU_REFUND_WORDS = ("true",)
ALL_REFUND_WORDS = ORDER_REFUND_WORDS + SKU_REFUND_WORDS


@dataclass(frozen=True)
class Conventions:
    """Business rule settings for a single run. ``convention_impact`` reports the effect of changing them."""

    order_refund_words: tuple[str, ...] = ORDER_REFUND_WORDS
    """Values in the returns sheet that the order table treats as a refund."""

    sku_refund_words: tuple[str, ...] = SKU_REFUND_WORDS
    """Values that the SKU table treats as a refund. The default differs from the order table's."""

    untimed_sessions_win: bool = True
    """Whether a session with a missing or unparseable timestamp counts as a client's latest."""

    clean_hr: bool = False
    """Whether payroll also includes hires whose date is embedded in other text."""


CORRECTED = Conventions(
    ALL_REFUND_WORDS, ALL_REFUND_WORDS, untimed_sessions_win=False, clean_hr=True
)
"""The business rules with the legacy quirks corrected."""
