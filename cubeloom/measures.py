"""Names of the stored measures, as spelled in the planning system (NFC-normalized Unicode)."""

# Amounts in euros.
PRODUCTION = "Production (€ HT)"
REGIE_PRODUCTION = "Prod_val_regie"
MARGIN = "Marge HT"
REGIE_MARGIN = "Marge HT Régie"
FIXED_PRICE_MARGIN = "Marge HT Forfait"
FIXED_PRICE_PROGRESS = "Cumul_prod_val_forfait"
FIXED_PRICE_BUDGET = "Budget_val_forfait"
FIXED_PRICE_REMAINING = "Raf_prod_val_forfait"
CONSUMED_VALUE = "Valorisation_jours_conso"
BOUGHT_COST = "Valorisation Acheté"
BOUGHT_COMMITTED = "Montant Acheté (Raf)"
BOUGHT_COST_TO_DATE = "Montant Acheté (YTD)"
BUDGET = "Budget (€ HT)"

# Days.
PRODUCED_DAYS = "Jours produits (J/H)"
REGIE_DAYS = "Jours_produits_regie"
BOOKED_DAYS = "Jours_imputés"
CONSUMED_DAYS = "Jours_consommés"
ABSENCE_DAYS = "Jours absences"
USED_DAYS = "Jours Produits & Absences"
BOUGHT_DAYS = "Jours Achetés"
BOUGHT_DAYS_TO_DATE = "Jours Achetés (YTD)"
FIXED_PRICE_PROGRESS_DAYS = "Cumul_prod_jh_forfait"
FIXED_PRICE_BUDGET_DAYS = "Budget_jh_forfait"
FIXED_PRICE_REMAINING_DAYS = "Raf_prod_jh_forfait"

# Daily rates in euros. A rate applies to a single assignment and is non-additive.
MONTHLY_RATE = "TJM Mensuel"
ANNUAL_RATE = "TJM Annuel"
MONTHLY_BUYING_RATE = "TJM Mensuel Acheté"
ANNUAL_BUYING_RATE = "TJM Annuel Acheté"
RATES = (MONTHLY_RATE, ANNUAL_RATE, MONTHLY_BUYING_RATE, ANNUAL_BUYING_RATE)

# Full-time equivalents.
HEADCOUNT = "Effectif mensuel"

# Measures derived by the rules: ratios, running totals and the full-year forecast.
DAY_RATE = "TJM"
BUYING_RATE = "TJM Acheté"
THEORETICAL_RATE = "TJM theorique"
UTILISATION = "Taux dutilisation"
PRESENCE = "Taux présence"
DERIVED_RATIOS = (DAY_RATE, BUYING_RATE, THEORETICAL_RATE, UTILISATION, PRESENCE)
PRODUCTION_TO_DATE = "Production € (YTD)"
DAYS_TO_DATE = "Jours produits (YTD)"
REGIE_PRODUCTION_TO_DATE = "Cumul_prod_val_regie"
REGIE_DAYS_TO_DATE = "Cumul_prod_jh_regie"
CONSUMED_DAYS_TO_DATE = "Jours consommés (YTD)"
PRODUCTION_TO_GO = "Production (Raf année)"
DAYS_TO_GO = "Jours produits (Raf année)"
PRODUCTION_FORECAST = "Production (prev année)"
DAYS_FORECAST = "Jours produits (prev année)"

# Semi-additive month-end snapshots: they can be summed across members, but not across months.
LEVEL_MEASURES = (
    HEADCOUNT,
    FIXED_PRICE_PROGRESS,
    FIXED_PRICE_PROGRESS_DAYS,
    BOUGHT_COST_TO_DATE,
    BOUGHT_DAYS_TO_DATE,
    PRODUCTION_TO_DATE,
    DAYS_TO_DATE,
    REGIE_PRODUCTION_TO_DATE,
    REGIE_DAYS_TO_DATE,
    CONSUMED_DAYS_TO_DATE,
    PRODUCTION_TO_GO,
    DAYS_TO_GO,
    PRODUCTION_FORECAST,
    DAYS_FORECAST,
)

# Level measures keyed by a year-to-date period or a year instead of a month.
YTD_PERIOD_MEASURES = (
    PRODUCTION_TO_DATE,
    DAYS_TO_DATE,
    REGIE_PRODUCTION_TO_DATE,
    REGIE_DAYS_TO_DATE,
    CONSUMED_DAYS_TO_DATE,
)
YEAR_PERIOD_MEASURES = (PRODUCTION_FORECAST, DAYS_FORECAST)

# Maps each measure column of the wide table to its measure name, in column order.
WIDE_MEASURES = {
    "prod_val_regie": REGIE_PRODUCTION,
    "jours_produits_regie": REGIE_DAYS,
    "jours_imputes": BOOKED_DAYS,
    "jours_consommes": CONSUMED_DAYS,
    "jours_produits_et_absences": USED_DAYS,
    "jours_absences": ABSENCE_DAYS,
    "jours_vendus": "Jours Vendus",
    "jours_achetes": BOUGHT_DAYS,
    "jours_achetes_raf": "Jours Achetés (Raf)",
    "jours_achetes_ytd": BOUGHT_DAYS_TO_DATE,
    "tjm_annuel": ANNUAL_RATE,
    "tjm_mensuel": MONTHLY_RATE,
    "tjm_annuel_achete": ANNUAL_BUYING_RATE,
    "tjm_mensuel_achete": MONTHLY_BUYING_RATE,
    "raf_jours_produits_regie": "RAF_jours_produits_regie",
    "raf_prod_val_regie": "Raf_prod_val_regie",
    "raf_prod_jh_forfait": FIXED_PRICE_REMAINING_DAYS,
    "raf_prod_val_forfait": FIXED_PRICE_REMAINING,
    "marge_ht_regie": REGIE_MARGIN,
    "marge_ht_forfait": FIXED_PRICE_MARGIN,
    "valorisation_jours_conso": CONSUMED_VALUE,
    "valorisation": "Valorisation",
    "valorisation_achete": BOUGHT_COST,
    "valorisation_vendu": "Valorisation Vendu",
    "montant_achete_raf": BOUGHT_COMMITTED,
    "montant_achete_ytd": BOUGHT_COST_TO_DATE,
    "effectif_mensuel": HEADCOUNT,
}
