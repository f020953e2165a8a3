"""Column names and headers of the CRM export, the chart of accounts and the sales-order import."""

# The 14 contract fields, each mapped to its accepted export headers (matched exactly).
FIELD_HEADERS = {
    "client": ("Fournisseur", "Fournisseur ↑", "Fournisseur  ↑", "Client"),
    "account_name": ("Account Name", "Lignes de la commande/Description1"),
    "meter_id": ("Compteur", "PDL"),
    "product": ("Energie", "Lignes de la commande/Produit"),
    "deal_type": ("Type",),
    "introducer": ("Gestionnaire", "Apporteur d'affaire"),
    "seller": ("Propriétaire de l'opportunité", "Vendeur"),
    "share": ("Pourcentage rétrocession", "Pourcentage.1"),
    "unit_price": ("Prévisionnel commision", "Lignes de la commande/Prix Unitaire"),
    "signed_on": ("Date de signature", "Lignes de la commande/Date de signature"),
    "starts_on": ("Date de Début Souhaitée", "Lignes de la commande/Description3"),
    "ends_on": ("Date de fin contrat CE", "Lignes de la commande/Description4"),
    "duration_months": ("Durée", "Lignes de la commande/Description5"),
    "annual_mwh": (
        "CAR validée fournisseur (MWh)",
        "Lignes de la commande/Description6",
    ),
}
FIELDS = tuple(FIELD_HEADERS)
HEADER_FIELDS = {
    header: field for field, headers in FIELD_HEADERS.items() for header in headers
}
REQUIRED_FIELDS = ("deal_type", "introducer", "product")
# A row that is blank in all of these fields is not a contract, even if it has dates or volumes.
CONTENT_FIELDS = FIELDS[: FIELDS.index("unit_price") + 1]
# The fields that hold names and labels.
NAME_FIELDS = ("client", "account_name", "product", "deal_type", "introducer", "seller")

# The chart's columns and their headers in a chart workbook.
CHART_HEADERS = {"plan": "Plan", "label": "Compte analytique", "account_id": "ID"}
# Placeholder posted for a chart row without an ID, so that the missing value is visible in the accounts.
MISSING_ID = "nan"

# The 13 columns of the sales-order import and the headers that the accounting system expects.
IMPORT_HEADERS = {
    "client": "Client",
    "product": "Lignes de la commande/Produit",
    "display_type": "Lignes de la commande/Type d'affichage",
    "title": "Lignes de la commande/Description1.1",
    "meter_note": "Lignes de la commande/Description2",
    "signed_note": "Lignes de la commande/Description",
    "start_note": "Lignes de la commande/Description3",
    "end_note": "Lignes de la commande/Description4",
    "duration_note": "Lignes de la commande/Description5",
    "consumption_note": "Lignes de la commande/Description6",
    "quantity": "Lignes de la commande/Quantité",
    "unit_price": "Lignes de la commande/Prix Unitaire",
    "allocation": "Lignes de la commande/Distribution Analytique",
}
IMPORT_COLUMNS = tuple(IMPORT_HEADERS)
LINES_PER_CONTRACT = 2
OUTPUT_SUFFIX = "_transforme.xlsx"
