"""Quality rules on small literal sales, including absent columns and box edges.

The sales, names and addresses below are made up for the tests.
"""

from parcelflow.plans.sold import flag_enriched

SOLD_COLUMNS = ["source_file", "ListingKey", "MlsStatus", "CloseDate", "PurchaseContractDate",
                "ListingContractDate", "ContractStatusChangeDate", "ClosePrice", "LivingArea",
                "DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger", "Latitude", "Longitude",
                "ListAgentFirstName", "ListAgentLastName", "BuyerAgentFirstName", "BuyerAgentLastName",
                "year_month", "rate_30yr_fixed"]


def sale(**kw):
    base = dict(source_file="sold202401.csv", ListingKey=1, MlsStatus="Closed", CloseDate="2024-01-20",
                PurchaseContractDate="2024-01-10", ListingContractDate="2024-01-01",
                ContractStatusChangeDate="2024-01-20", ClosePrice="500000", LivingArea="1500",
                DaysOnMarket="9", BedroomsTotal="3", BathroomsTotalInteger="2", Latitude="34.0",
                Longitude="-118.0", ListAgentFirstName="Ann", ListAgentLastName="Ho",
                BuyerAgentFirstName="Bo", BuyerAgentLastName="Li", year_month="2024-01", rate_30yr_fixed=6.5)
    base.update(kw)
    return tuple(base[c] for c in SOLD_COLUMNS)


def flags_of(spark, rows, columns=SOLD_COLUMNS):
    schema = ", ".join(f"{c} {'bigint' if c == 'ListingKey' else 'double' if c == 'rate_30yr_fixed' else 'string'}"
                       for c in columns)
    df = spark.createDataFrame(rows, schema)
    return [r.asDict() for r in flag_enriched(df).orderBy("ListingKey").collect()]


def test_zero_values_only_price_and_area_flagged(spark):
    [r] = flags_of(spark, [sale(ClosePrice="0", LivingArea="0", DaysOnMarket="0", BedroomsTotal="0")])
    assert r["invalid_close_price_flag"] and r["invalid_living_area_flag"]
    assert not r["invalid_days_on_market_flag"] and not r["invalid_bedrooms_flag"]


def test_timeline_equal_dates_and_null_purchase_are_fine(spark):
    rows = flags_of(spark, [sale(ListingKey=1, CloseDate="2024-01-05", PurchaseContractDate="2024-01-05",
                                 ListingContractDate="2024-01-05"),
                            sale(ListingKey=2, PurchaseContractDate=None)])
    assert not any(r["negative_timeline_flag"] for r in rows)


def test_box_edges_and_one_coordinate(spark):
    rows = flags_of(spark, [sale(ListingKey=1, Latitude="32", Longitude="-124.5"),
                            sale(ListingKey=2, Latitude="42.5", Longitude="-114"),
                            sale(ListingKey=3, Latitude="0", Longitude=None),
                            sale(ListingKey=4, Latitude="34", Longitude="118")])
    assert not rows[0]["invalid_coordinates_flag"] and not rows[1]["invalid_coordinates_flag"]
    assert rows[2]["missing_coordinates_flag"] and rows[2]["zero_coordinates_flag"]
    assert not rows[2]["implausible_ca_coordinates_flag"]
    assert rows[3]["longitude_positive_flag"] and rows[3]["implausible_ca_coordinates_flag"]


def test_status_padding_case_and_null(spark):
    rows = flags_of(spark, [sale(ListingKey=1, MlsStatus=" SOLD "), sale(ListingKey=2, MlsStatus="Pending"),
                            sale(ListingKey=3, MlsStatus=None), sale(ListingKey=4, MlsStatus="CLOSED\t")])
    assert [r["sold_status_not_closed_flag"] for r in rows] == [False, True, True, False]


def test_parse_failures_and_missing_dates(spark):
    rows = flags_of(spark, [sale(ListingKey=1, CloseDate="2024-02-30"), sale(ListingKey=2, CloseDate=None),
                            sale(ListingKey=3, CloseDate="NA")])
    assert [r["CloseDate_parse_failed_flag"] for r in rows] == [True, False, False]
    assert all(r["missing_close_date_flag"] for r in rows)


def test_names_rebuilt(spark):
    [r] = flags_of(spark, [sale(ListAgentFirstName=None, ListAgentLastName="Lee", BuyerAgentFirstName=" ",
                                BuyerAgentLastName=None)])
    assert r["BuyerAgentFullName"] == "Unknown Unknown"


def test_absent_columns_take_rule_defaults(spark):
    cols = [c for c in SOLD_COLUMNS if c not in ("ClosePrice", "BedroomsTotal")]
    row = dict(zip(SOLD_COLUMNS, sale()))
    [r] = flags_of(spark, [tuple(row[c] for c in cols)], cols)
    assert r["invalid_close_price_flag"] is True and r["invalid_bedrooms_flag"] is False
