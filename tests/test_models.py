"""Models and indices against brute-force fits and held-out accuracy."""

import os

import numpy as np
import pandas as pd

from parcelflow.plans import market, models


def test_repeat_sales_index_matches_dense_least_squares(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    pairs = models.repeat_sale_pairs(spark, root).toPandas()
    pairs["m1"] = pd.to_datetime(pairs["first_date"]).dt.strftime("%Y-%m")
    pairs["m2"] = pd.to_datetime(pairs["second_date"]).dt.strftime("%Y-%m")
    pairs = pairs[pairs.m1 != pairs.m2]
    got = models.repeat_sales_price_index(spark, root).toPandas().set_index("year_month")
    months = sorted(set(pairs.m1) | set(pairs.m2))
    assert list(got.index.sort_values()) == months
    base = months[0]
    linked = got.index[got["index"].notna()]
    free = [m for m in months if m in linked and m != base]
    x = np.zeros((len(pairs), len(free)))
    for i, (a, b) in enumerate(zip(pairs.m1, pairs.m2)):
        if b in free:
            x[i, free.index(b)] += 1
        if a in free:
            x[i, free.index(a)] -= 1
    keep = pairs.m1.isin(linked) & pairs.m2.isin(linked)
    y = np.log(pairs.second_price / pairs.first_price).to_numpy()
    coef, *_ = np.linalg.lstsq(x[keep.to_numpy()], y[keep.to_numpy()], rcond=None)
    assert got.loc[base, "index"] == 100.0
    np.testing.assert_allclose(got.loc[free, "index"].to_numpy(), 100 * np.exp(coef), rtol=1e-6)


def test_hedonic_model_matches_dense_least_squares(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = models.hedonic_price_model(spark, root).toPandas().set_index("term")
    s = market.res_sales(spark, root).toPandas()
    s = s[(s.LivingArea > 0) & s.BedroomsTotal.notna() & s.BathroomsTotalInteger.notna()
          & s.YearBuilt.notna() & s.CloseDate.notna()]
    counties = sorted(s.CountyOrParish.unique())
    x = pd.DataFrame({"intercept": 1.0, "ln_living_area": np.log(s.LivingArea), "bedrooms": s.BedroomsTotal,
                      "bathrooms": s.BathroomsTotalInteger,
                      "age": pd.to_datetime(s.CloseDate).dt.year - s.YearBuilt})
    for c in counties[1:]:
        x[f"county={c}"] = (s.CountyOrParish == c).astype(float)
    y = np.log(s.ClosePrice)
    coef, *_ = np.linalg.lstsq(x.to_numpy(), y.to_numpy(), rcond=None)
    np.testing.assert_allclose(got.loc[list(x.columns), "coefficient"].to_numpy(), coef, rtol=1e-6, atol=1e-9)
    resid = y - x.to_numpy() @ coef
    r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert abs(got["r2"].iloc[0] - r2) < 1e-6 and (got["n"] == len(s)).all()


def test_approx_quantiles_within_rank_bound(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = market.approx_price_quantiles_by_county(spark, root).toPandas().set_index("CountyOrParish")
    s = market.res_sales(spark, root).select("CountyOrParish", "ClosePrice").toPandas()
    for county, g in s.groupby("CountyOrParish"):
        v = np.sort(g.ClosePrice.to_numpy())
        n = len(v)
        assert got.loc[county, "n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(v == got.loc[county, col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - np.ceil(q * n))) <= max(0.01 * n, 1)


def test_approx_distinct_agents_within_tolerance(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    got = market.approx_distinct_buyer_agents_by_month(spark, root).toPandas().set_index("year_month")
    s = market.res_sales(spark, root).select("year_month", "BuyerAgentMlsId").toPandas()
    s["a"] = s.BuyerAgentMlsId.str.strip().str.upper().replace("", None)
    exact = s.groupby("year_month")["a"].nunique()
    assert ((got.distinct_agents - exact.loc[got.index]).abs() <= np.maximum(1, 0.05 * exact.loc[got.index])).all()


def test_geo_clusters_assign_every_map_ready_sale(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = models.geo_clusters(spark, root, k=6).toPandas()
    assert got.cluster.between(0, 5).all() and got.cluster.nunique() > 1
    centers = got.groupby("cluster")[["Latitude", "Longitude"]].mean()
    d = ((got[["Latitude", "Longitude"]].to_numpy()[:, None, :] - centers.to_numpy()[None]) ** 2).sum(-1)
    assert (centers.index.to_numpy()[d.argmin(1)] == got.cluster.to_numpy()).mean() > 0.95


def test_close_model_beats_chance_on_held_out_listings(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    root = os.path.join(data_root, "sf0.01")
    f = models.listing_features(spark, root)
    finished = f.where(~f.MlsStatus.isin(*models.ACTIVE_STATUSES))
    train, test = map(models.at_earlier_ages, finished.randomSplit([0.7, 0.3], seed=11))
    model = models.fit_close_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6
    scored = models.close_probability_model(spark, root).toPandas()
    assert scored.close_probability.between(0, 1).all()
    assert set(scored.MlsStatus) <= set(models.ACTIVE_STATUSES)
