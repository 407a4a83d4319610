"""Transform claim submissions into booked claims: pricing, adjudication and length of stay."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from starmetrics.functions.keys import first_match, key_modulo
from starmetrics.functions.numbers import round_to_cents
from starmetrics.healthcare.star import CLAIMS
from starmetrics.operators.lookups import lookup


class PricingRule(NamedTuple):
    """A rule that computes the billed amount from a base charge as ``charge * factor + fee``."""

    factor: Decimal
    fee: int

    def of(self, charge: Column) -> Column:
        return charge * self.factor + self.fee


class RateRule(NamedTuple):
    """A deterministic rate derived from the claim ID: ``lowest + (multiplier * id mod spread)`` percent."""

    lowest: int
    multiplier: int
    spread: int

    def of(self, amount: Column) -> Column:
        percent = self.lowest + key_modulo(
            col("claim_id"), self.spread, self.multiplier
        )
        return amount * percent.cast("decimal(3, 0)") * Decimal("0.01")


# Surgical pricing applies regardless of category; other procedures are priced by category.
SURGICAL_PRICING = PricingRule(Decimal("8"), 5000)
CATEGORY_PRICING = {
    "Emergency": PricingRule(Decimal("3"), 800),
    "Radiology": PricingRule(Decimal("1.5"), 200),
    "Lab": PricingRule(Decimal("0.2"), 20),
}
STANDARD_PRICING = PricingRule(Decimal("1"), 100)

# The allowed and patient rates apply to the billed amount; the paid rate applies to the allowed amount.
ALLOWED_RATE_RULE = RateRule(lowest=60, multiplier=17, spread=30)
PAID_RATE_RULE = RateRule(lowest=75, multiplier=23, spread=25)
PATIENT_RATE_RULE = RateRule(lowest=5, multiplier=11, spread=15)
UNPAID_STATUSES = ("Denied", "Pending", "Under Review")

# Maximum length of stay, in days.
SURGICAL_STAY_DAYS = 7
INPATIENT_STAY_DAYS = 5

_AMOUNT_PRECISION = 18


def join_procedures(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Join the procedure attributes needed for billing, dropping claims with no matching procedure."""
    return lookup(
        claims,
        procedures.select("procedure_id", "procedure_category", "is_surgical"),
        ["procedure_id"],
    )


def with_billed_amount(claims: DataFrame) -> DataFrame:
    """Compute ``billed_amount`` from ``base_billed`` and the procedure's pricing rule."""
    charge = col("base_billed")
    category = col("procedure_category")
    pricing_cases = [(col("is_surgical"), SURGICAL_PRICING.of(charge))]
    pricing_cases += [
        (category == name, rule.of(charge)) for name, rule in CATEGORY_PRICING.items()
    ]
    billed = first_match(pricing_cases, STANDARD_PRICING.of(charge))
    return claims.withColumn("billed_amount", round_to_cents(billed, _AMOUNT_PRECISION))


def adjudicate(claims: DataFrame) -> DataFrame:
    """Derive the allowed, paid and patient amounts. For denied claims, the patient owes the full ``billed_amount``.

    The paid amount is based on the unrounded allowed amount, so each result is rounded only once.
    """
    billed = col("billed_amount")
    status = col("claim_status")
    allowed = ALLOWED_RATE_RULE.of(billed)
    amounts = {
        "allowed_amount": allowed,
        "paid_amount": when(status.isin(*UNPAID_STATUSES), 0).otherwise(
            PAID_RATE_RULE.of(allowed)
        ),
        "patient_responsibility": when(status == "Denied", billed).otherwise(
            PATIENT_RATE_RULE.of(billed)
        ),
    }
    return claims.withColumns(
        {
            name: round_to_cents(amount, _AMOUNT_PRECISION)
            for name, amount in amounts.items()
        }
    )


def with_length_of_stay(claims: DataFrame) -> DataFrame:
    """Add ``length_of_stay_days``: at least 1 for surgical and inpatient claims, otherwise 0."""
    claim_id = col("claim_id")
    stay_cases = [
        (col("is_surgical"), 1 + key_modulo(claim_id, SURGICAL_STAY_DAYS)),
        (
            col("procedure_category") == "Inpatient",
            1 + key_modulo(claim_id, INPATIENT_STAY_DAYS),
        ),
    ]
    return claims.withColumn("length_of_stay_days", first_match(stay_cases, 0))


def build_claims_fact(submissions: DataFrame, procedures: DataFrame) -> DataFrame:
    """Build the claims fact table, with one row per submission that has a matching procedure."""
    booked_df = with_length_of_stay(
        adjudicate(with_billed_amount(join_procedures(submissions, procedures)))
    )
    return booked_df.select(*[name for name in CLAIMS.columns if name != "posted_at"])
