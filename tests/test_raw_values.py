"""Statuses and property types that count as they were sent."""

from parcelflow.plans import listings, market
from parcelflow.streaming import listing_upsert

# Made-up listings with padded, blank and placeholder statuses.
STATUSES = [(1, " Active\t", "Active"), (2, "  ", ""), (3, "NA", "NA"), (4, None, None), (5, "closed", "closed")]


def listed(spark):
    rows = [("listed202401.csv", key, raw, "2024-01-05", "$100") for key, raw, _ in STATUSES]
    return spark.createDataFrame(rows, "source_file string, ListingKey long, MlsStatus string, "
                                       "ListingContractDate string, ListPrice string")


def test_current_statuses_are_only_trimmed(spark, scratch):
    want = {key: status for key, _, status in STATUSES}
    assert {r.ListingKey: r.MlsStatus for r in listings.current_listings(listed(spark)).collect()} == want
    listed(spark).write.parquet(f"{scratch}/landing")
    found = listing_upsert.run(spark, f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/table")
    assert {r.ListingKey: r.MlsStatus for r in found.collect()} == want


def test_types_are_summarised_as_sent(spark, monkeypatch):
    rows = [("Residential", 1.0), (" Residential", 3.0), (" Residential", 5.0), (None, 7.0)]
    sales = spark.createDataFrame([(t, p, p, p) for t, p in rows],
                                  "PropertyType string, ClosePrice double, LivingArea double, DaysOnMarket double")
    monkeypatch.setattr(market, "analysis_ready_sales", lambda *_: sales)
    found = market.numeric_summary_by_type(spark, "").where("measure = 'ClosePrice'").collect()
    assert {r.PropertyType: (r.n, r.p50) for r in found} == {"Residential": (1, 1.0), " Residential": (2, 4.0), None: (1, 7.0)}
