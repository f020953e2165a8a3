"""Business rule configuration for the import."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ImportRules:
    """Settings that vary by broker or CRM report. Labels are spelled as in the chart of accounts."""

    # CRM report layout.
    upload_sheet: str = "Import ERP"
    working_sheet: str = "Copie de Import ERP"
    header_row: int = 16
    footer_rows: int = 4

    # Dimensions of the analytic chart of accounts.
    unit_plan: str = "01 - BU"
    type_plan: str = "02 - Niveau"
    product_plan: str = "03 - Niveau"
    partner_plan: str = "04 - Niveau"

    # The broker's name and fixed accounts, with fallback ids for accounts missing from the chart.
    house_name: str = "Maison Energie"
    external_label: str = "01- Courtage Externe"
    external_id: str = "49"
    internal_label: str = "02 - Courtage Internes"
    internal_id: str = "48"
    residual_label: str = "Maison Energie AA"
    residual_id: str = "76"
    no_partner_id: str = "0"

    # Business units with this id prefix allocate the residual commission to the broker.
    residual_prefix: str = "49"
    # Parse the share twice, so a value first parsed as 1 percent allocates 100 percent.
    reread_share: bool = True

    # Also parse free-form dates, such as '3 April 2025' or 'T1 2026'.
    free_dates: bool = False
    # In free-form dates, numbers in this range are treated as spreadsheet serial dates (1982 to 2064).
    day_numbers: tuple[int, int] = (30_000, 59_999)

    # Predictions treat a consumption or duration outside these ranges as a data entry error and ignore it.
    plausible_mwh: tuple[float, float] = (0.1, 1e6)
    plausible_months: tuple[float, float] = (1, 1200)

    @property
    def field_plans(self) -> dict[str, str]:
        """Map each label field to the plan used for its account lookup."""
        return {
            "deal_type": self.type_plan,
            "product": self.product_plan,
            "introducer": self.partner_plan,
            "seller": self.partner_plan,
        }


DEFAULT_RULES = ImportRules()
