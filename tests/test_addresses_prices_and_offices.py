"""Misspelt addresses, stored price sketches and office influence, against brute-force versions."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.operators import near_text
from parcelflow.operators.near_text import near_texts
from parcelflow.plans import addresses, market, networks, price_sketches


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_near_texts_match_brute_force(spark, most):
    draw = random.Random(most)
    word = lambda: "".join(draw.choice("abé") for _ in range(draw.randrange(0, 9)))
    left, right = ({(draw.choice("xy"), word()) for _ in range(150)} for _ in range(2))
    found = near_texts(spark.createDataFrame(sorted(left), "k string, a string"),
                       spark.createDataFrame(sorted(right), "k string, b string"), "a", "b", ["k"], most).collect()
    want = {(k, a, b, edits(a, b)) for k, a in left for j, b in right if j == k and a and b and 1 <= edits(a, b) <= most}
    assert {tuple(r) for r in found if r.a and r.b} == want and len(found) == len(set(found))


@pytest.mark.parametrize("crowded", [0, 75, 1000])
def test_crowded_and_other_keys_give_the_same_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_text, "CROWDED", crowded)
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abc") for _ in range(draw.randrange(1, 9)))
    left, right = ({(draw.choice("xyy"), word()) for _ in range(200)} for _ in range(2))
    found = near_texts(spark.createDataFrame(sorted(left), "k string, a string"),
                       spark.createDataFrame(sorted(right), "k string, b string"), "a", "b", ["k"]).collect()
    assert sorted(map(tuple, found)) == sorted((k, a, b, edits(a, b)) for k, a in left for j, b in right
                                               if j == k and 1 <= edits(a, b) <= 2)


def test_misspelt_addresses_find_their_listing(spark):
    schema = "ListingKey long, UnparsedAddress string, PostalCode string"
    # Made-up addresses.
    sold = [(1, " 12 Oak  Street", "90001-1234"), (2, "14 Oak Street", "90001"), (3, "7 Elm Road", "90001"),
            (4, "Undisclosed Address", "90001"), (5, None, "90001"), (6, "8 Elm Road", "N/A"), (1, "12 oak street", "90001")]
    listed = [(1, "12 Ok Street", "90001"), (9, "12 OAK STREETS", "90001"), (2, "15 Oak Street", "90001"),
              (3, "7 ELM ROAD", "90001"), (3, "7 Elm Rad", "90001"), (8, "12 Ok Street", "90002")]
    found = addresses.misspelt_addresses(spark.createDataFrame(sold, schema), spark.createDataFrame(listed, schema))
    assert {tuple(r) for r in found.collect()} == {("90001", "12 OAK STREET", "12 OK STREET", 1, True),
                                                  ("90001", "12 OAK STREET", "12 OAK STREETS", 1, False)}


def test_rolling_quantiles_are_close_and_counts_exact(spark, data_root, monkeypatch):
    root = os.path.join(data_root, "sf0.01")
    monkeypatch.setattr(price_sketches, "SKETCH_SIZE", 512)
    sales = market.res_sales(spark, root).select("CountyOrParish", "year_month", "ClosePrice").toPandas()
    sales["no"] = sales.year_month.map(lambda m: int(m[:4]) * 12 + int(m[5:]))
    rows = price_sketches.rolling_year_price_quantiles(spark, root).collect()
    assert {(r.CountyOrParish, r.month) for r in rows} == set(zip(sales.CountyOrParish, sales.year_month))
    for r in rows:
        no = int(r.month[:4]) * 12 + int(r.month[5:])
        prices = np.sort(sales[(sales.CountyOrParish == r.CountyOrParish) & sales.no.between(no - 11, no)].ClosePrice)
        assert r.n == len(prices)
        for value, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            low, high = np.searchsorted(prices, value, "left") + 1, np.searchsorted(prices, value, "right")
            assert low <= high and low - 0.01 * r.n - 1 <= math.ceil(q * r.n) <= high + 0.01 * r.n + 1


def test_a_month_sent_again_replaces_its_sketch(spark, scratch):
    sales = spark.createDataFrame([("A", "2024-01", 1.0), ("A", "2024-02", 2.0), ("A", "2024-02", 3.0)],
                                  "CountyOrParish string, year_month string, ClosePrice double")
    price_sketches.store_price_sketches(sales, scratch)
    price_sketches.store_price_sketches(sales.where("ClosePrice = 2.0"), scratch)
    found = price_sketches.period_quantiles(price_sketches.stored_sketches(spark, scratch)).first()
    assert (found.n, found.p10, found.p90) == (2, 1.0, 2.0)


def test_influence_solves_its_equations(spark, data_root):
    draw = random.Random(8)
    deals = [(f"o{draw.randrange(30)}", f"o{draw.randrange(30, 60)}", draw.randrange(1, 9)) for _ in range(150)]
    deals += [("alone", "together", 3), ("o1", "o30", 400)]
    found = networks.influence(spark.createDataFrame(deals, "a string, b string, sales long")).toPandas().set_index("office")
    names = list(found.index)
    ties = np.zeros((len(names), len(names)))
    for a, b, n in deals:
        ties[names.index(a), names.index(b)] += n
        ties[names.index(b), names.index(a)] += n
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * ties / ties.sum(0), np.full(len(names), 0.15 / len(names)))
    assert np.abs(found.influence / exact - 1).max() < 1e-4 and abs(found.influence.sum() - 1) < 1e-6
    assert (found.sales == ties.sum(0)).all() and (found.partners == (ties > 0).sum(0)).all()
    assert networks.influence(spark.createDataFrame([], "a string, b string, sales long")).count() == 0
