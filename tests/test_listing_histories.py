"""Contract-date rates, listing versions and time on the market."""

import datetime
import os

import pytest
from parcelflow.plans import listing_sql, rates, time_on_market, versions
from tests.compare import diff

CASES = {
    "rates": (rates.rate_at_contract_date, listing_sql.RATE_AT_CONTRACT_SQL),
    "versions": (versions.listing_versions, listing_sql.VERSIONS_SQL),
    "curve": (time_on_market.time_to_sale_curve, listing_sql.TIME_TO_SALE_SQL),
    "relisted": (time_on_market.relisted_homes, listing_sql.RELISTED_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, data_root, name):
    query, sql = CASES[name]
    root = os.path.join(data_root, "sf0.01")
    assert diff(query(spark, root), sql, root) == ""


@pytest.mark.parametrize("name", ["rates", "versions"])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    query, sql = CASES[name]
    root = os.path.join(data_root, "odd")
    assert diff(query(spark, root), sql, root) == ""


def test_the_listings_of_a_month(spark, data_root):
    """What was known in a month is what the versions of the files up to then end with."""
    root = os.path.join(data_root, "sf0.01")
    known = versions.as_known_in(versions.listing_versions(spark, root), "2025-03")
    sql = listing_sql.VERSIONS_SQL.replace("QUALIFY row_number() OVER (PARTITION BY ListingKey, month",
                                           "WHERE month <= '2025-03' QUALIFY row_number() OVER (PARTITION BY ListingKey, month")
    assert diff(known.drop("valid_to"), f"SELECT * EXCLUDE (valid_to) FROM ({sql}) WHERE valid_to IS NULL", root) == ""
