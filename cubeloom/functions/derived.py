"""Row-level business measures derived from the stored measures.

These functions reference wide-table columns by name: ``forfait_regie``, ``ressource`` and the
measure columns. An imputation missing from its dimension has a null billing type, which is
deliberately treated as time and materials when counting days but as fixed price when valuing them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide, when

from cubeloom.axes import OVERPRODUCTION
from cubeloom.functions.text import to_sql_literals
from cubeloom.functions.values import round_half_up

IS_FIXED_PRICE = "forfait_regie = 'Forfait'"
IS_OVERPRODUCTION = f"ressource = {to_sql_literals(OVERPRODUCTION)}"
_IS_BILLED_AS_PRODUCED = "forfait_regie <> 'Forfait'"


def gross_margin() -> Column:
    """Sum the time-and-materials and fixed-price margins, treating nulls as 0."""
    return expr("coalesce(marge_ht_regie, 0D) + coalesce(marge_ht_forfait, 0D)")


def selling_rate() -> Column:
    """Return the day rate for the month, falling back to the annual rate."""
    return expr("coalesce(tjm_mensuel, tjm_annuel)")


def buying_rate() -> Column:
    """Return the subcontractor day rate for the month, falling back to the annual rate."""
    return expr("coalesce(tjm_mensuel_achete, tjm_annuel_achete)")


def adjusted_days() -> Column:
    """Return the days actually worked: booked days for fixed-price work, otherwise billed days."""
    return expr(f"if({IS_FIXED_PRICE}, jours_imputes, jours_produits_regie)")


def theoretical_production() -> Column:
    """Return the value of the work: the billed amount, or days times day rate if fixed-price.

    Requires ``jours_produits_redresses`` and ``tjm``. Overproduction has no rate, so it is null.
    """
    return expr(f"""CASE
            WHEN {_IS_BILLED_AS_PRODUCED} THEN prod_val_regie
            WHEN ({IS_OVERPRODUCTION}) IS NOT TRUE THEN jours_produits_redresses * tjm
        END""")


def theoretical_rate() -> Column:
    """Return the day rate implied by :func:`theoretical_production`, or null if days round to 0."""
    days = round_half_up("jours_produits_redresses", 2)
    list_rate = expr(f"if({IS_OVERPRODUCTION}, NULL, tjm)")
    billed_rate = try_divide("prod_val_regie", days)
    rate = when(expr(_IS_BILLED_AS_PRODUCED), billed_rate).otherwise(list_rate)
    return when(days != 0, rate)
