"""Reconciliation in several passes, the surest first.

Each pass pairs only rows that the passes before it left without a partner, so
no row gets two partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.reconcile import PAIR_KEY, pair_by_reference, pair_ranked
from ledgerloom.operators.within_days import pair_within_days
from ledgerloom.session import materialize


def same_date(bank: DataFrame, client: DataFrame) -> DataFrame:
    """(bank_id, client_id) of rows with equal date and amount, paired in the order of their ids."""
    return pair_ranked(bank, client, PAIR_KEY)


def near_dates(bank: DataFrame, client: DataFrame) -> DataFrame:
    """pair_within_days; the rows are written before, without their texts, as it reads them several times."""
    return pair_within_days(*(materialize(side.select("id", *PAIR_KEY), "open-rows") for side in (bank, client)))


PASSES = {"date": same_date, "days": near_dates, "reference": pair_by_reference}


def match_in_passes(bank: DataFrame, client: DataFrame, passes=PASSES) -> DataFrame:
    """side, id, date, description, amount, matched_by, partner_id of every row of both ledgers.

    passes maps a name to a function that pairs two ledgers one to one. Rows
    that no pass pairs have matched_by `none` and no partner_id. Only the pairs
    of a pass are written; the next pass gets the other rows as a plan, so it
    moves no columns but those it uses.
    """
    columns = ["id", "date", "description", "amount"]
    left, found = [bank.select(*columns), client.select(*columns)], None
    for name, pair in passes.items():
        pairs = materialize(pair(*left).select("bank_id", "client_id", F.lit(name).alias("matched_by")), f"pairs-{name}")
        found = pairs if found is None else found.unionByName(pairs)
        left = [
            side.select(*columns).join(found.select(F.col(own).alias("id")), "id", "left_anti")
            for side, own in ((bank, "bank_id"), (client, "client_id"))
        ]
    sides = []
    for side, rows, own, other in (("bank", bank, "bank_id", "client_id"), ("client", client, "client_id", "bank_id")):
        partners = found.select(F.col(own).alias("id"), "matched_by", F.col(other).alias("partner_id"))
        sides.append(rows.select(*columns).join(partners, "id", "left").select(
            F.lit(side).alias("side"), *columns, F.coalesce("matched_by", F.lit("none")).alias("matched_by"), "partner_id"
        ))
    return sides[0].unionByName(sides[1])
