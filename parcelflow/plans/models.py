"""Price indices, price models, location clusters, sale probability and agent identity.

The row-level work (pairing sales, building features, scoring) runs as Spark jobs; the
models themselves are fitted from aggregated sufficient statistics or with Spark ML, so
no step gathers sales on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import months_between_keys, year_month
from parcelflow.functions.sql import ident
from parcelflow.functions.text import INNER_SPACE, strip_sql
from parcelflow.operators.dedup import latest_per_key
from parcelflow.operators.stats import connected_components, r_squared, solve_normal_equations
from parcelflow.plans.market import res_sales
from parcelflow.plans.sold import flagged_sales, geo_valid_rows
from parcelflow.sources import tables

PLACEHOLDER_ADDRESSES = ("UNDISCLOSED ADDRESS",)


# ---------------------------------------------------------------- repeat sales

def property_key() -> F.Column:
    """Normalised address (upper case, single spaces) and the 5-character postal prefix."""
    address = F.upper(F.regexp_replace(F.expr(strip_sql(ident("UnparsedAddress"))), INNER_SPACE, " "))
    postal = F.substring(F.expr(strip_sql(ident("PostalCode"))), 1, 5)
    usable = (address.isNotNull() & (address != "") & ~address.isin(*PLACEHOLDER_ADDRESSES)
              & F.col("PostalCode").isNotNull() & (F.col("PostalCode") != "Unknown"))
    return F.when(usable, F.concat(address, F.lit("|"), postal))


def repeat_sale_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive sales of the same residential property, one row per adjacent pair.

    Sales are first reduced to one per listing key (latest close date, then highest
    price). The pairing window is keyed by physical property, which holds a handful of
    sales; placeholder addresses that could gather many are excluded.
    """
    sales = res_sales(spark, root).select("ListingKey", "UnparsedAddress", "PostalCode", "CloseDate", "ClosePrice")
    one = latest_per_key(sales, "ListingKey", [F.col("CloseDate"), F.col("ClosePrice")], count_col=None)
    keyed = one.select(property_key().alias("property"), "ListingKey", "CloseDate", "ClosePrice").where(
        F.col("property").isNotNull())
    w = Window.partitionBy("property").orderBy("CloseDate", "ListingKey")
    prev = keyed.select(
        "property",
        F.lag("ListingKey").over(w).alias("first_key"), F.col("ListingKey").alias("second_key"),
        F.lag("CloseDate").over(w).alias("first_date"), F.col("CloseDate").alias("second_date"),
        F.lag("ClosePrice").over(w).alias("first_price"), F.col("ClosePrice").alias("second_price"))
    pairs = prev.where(F.col("first_key").isNotNull())
    return pairs.withColumn("months_between", months_between_keys("first_date", "second_date"))


def repeat_sales_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly repeat-sales index (base month = 100) by least squares over pairs.

    Pairs are aggregated per (first month, second month) into counts and sums of log
    price ratios; the normal equations over months are assembled from those few rows and
    solved on the driver. Months not linked to the base through pairs get a null index.
    """
    pairs = repeat_sale_pairs(spark, root).select(
        year_month("first_date").alias("m1"), year_month("second_date").alias("m2"),
        F.log(F.col("second_price") / F.col("first_price")).alias("y")).where(F.col("m1") != F.col("m2"))
    cells = pairs.groupBy("m1", "m2").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy")).collect()
    months = sorted({r["m1"] for r in cells} | {r["m2"] for r in cells})
    touching = {m: 0 for m in months}
    for r in cells:
        touching[r["m1"]] += r["n"]
        touching[r["m2"]] += r["n"]
    index = {m: None for m in months}
    if months:
        comp = connected_components(months, [(r["m1"], r["m2"]) for r in cells])
        base = months[0]
        linked = [m for m in months if comp[m] == comp[base]]
        free = linked[1:]
        pos = {m: i for i, m in enumerate(free)}
        xtx = np.zeros((len(free), len(free)))
        xty = np.zeros(len(free))
        for r in cells:
            if comp[r["m1"]] != comp[base]:
                continue
            for m, sign in ((r["m2"], 1.0), (r["m1"], -1.0)):
                if m in pos:
                    xty[pos[m]] += sign * r["sy"]
                    xtx[pos[m], pos[m]] += r["n"]
            if r["m1"] in pos and r["m2"] in pos:
                xtx[pos[r["m1"]], pos[r["m2"]]] -= r["n"]
                xtx[pos[r["m2"]], pos[r["m1"]]] -= r["n"]
        b = solve_normal_equations(xtx, xty) if free else np.zeros(0)
        index[base] = 100.0
        for m in free:
            index[m] = float(100.0 * np.exp(b[pos[m]]))
    rows = [(m, index[m], touching[m]) for m in months]
    return spark.createDataFrame(rows, "year_month string, index double, pairs bigint")


# ---------------------------------------------------------------- hedonic model

DENSE_TERMS = ("ln_living_area", "bedrooms", "bathrooms", "age")


def hedonic_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Log-linear OLS of close price on size, rooms, age and county indicators.

    One grouped aggregate per county yields every cross product the normal equations
    need; the intercept, the dense terms and the county indicators are assembled from
    those rows (one per county) and solved on the driver.
    """
    s = res_sales(spark, root).where(
        (F.col("LivingArea") > 0) & F.col("BedroomsTotal").isNotNull()
        & F.col("BathroomsTotalInteger").isNotNull() & F.col("YearBuilt").isNotNull()
        & F.col("CloseDate").isNotNull())
    x = s.select("CountyOrParish", F.log("ClosePrice").alias("y"), F.log("LivingArea").alias("ln_living_area"),
                 F.col("BedroomsTotal").alias("bedrooms"), F.col("BathroomsTotalInteger").alias("bathrooms"),
                 (F.year("CloseDate") - F.col("YearBuilt")).alias("age"))
    dense = ["one", *DENSE_TERMS]
    x = x.withColumn("one", F.lit(1.0))
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}") for i, a in enumerate(dense) for b in dense[i:]]
    aggs += [F.sum(F.col(a) * F.col("y")).alias(f"xy_{a}") for a in dense]
    aggs += [F.sum(F.col("y") * F.col("y")).alias("yy")]
    per_county = x.groupBy("CountyOrParish").agg(*aggs).collect()
    counties = sorted(r["CountyOrParish"] for r in per_county)
    dummies = counties[1:]
    terms = ["intercept", *DENSE_TERMS, *[f"county={c}" for c in dummies]]
    k = len(terms)
    xtx, xty = np.zeros((k, k)), np.zeros(k)
    yty, y_sum, n = 0.0, 0.0, 0
    for r in per_county:
        c = r["CountyOrParish"]
        idx = list(range(len(dense))) + ([len(dense) + dummies.index(c)] if c in dummies else [])
        src = dense + (["one"] if c in dummies else [])
        for i, (ti, si) in enumerate(zip(idx, src)):
            xty[ti] += r[f"xy_{si}"]
            for tj, sj in list(zip(idx, src))[i:]:
                a, b = (si, sj) if dense.index(si) <= dense.index(sj) else (sj, si)
                v = r[f"xx_{a}_{b}"]
                xtx[ti, tj] += v
                if ti != tj:
                    xtx[tj, ti] += v
        yty += r["yy"]
        y_sum += r["xy_one"]
        n += int(r["xx_one_one"])
    coef = solve_normal_equations(xtx, xty) if n else np.full(k, np.nan)
    r2 = r_squared(coef, xtx, xty, yty, y_sum, n) if n else None
    rows = [(t, None if n == 0 else float(c), n, r2) for t, c in zip(terms, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint, r2 double")


# ---------------------------------------------------------------- location clusters

def geo_clusters(spark: SparkSession, root: str, k: int = 12, seed: int = 7) -> DataFrame:
    """Market clusters of map-ready sale locations by k-means on (latitude, longitude)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    s = geo_valid_rows(flagged_sales(spark, root)).select("source_file", "ListingKey", "Latitude", "Longitude")
    points = VectorAssembler(inputCols=["Latitude", "Longitude"], outputCol="features").transform(s)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    return model.transform(points).select("source_file", "ListingKey", "Latitude", "Longitude",
                                          F.col("cluster").cast("int"))


# ---------------------------------------------------------------- sale probability

ACTIVE_STATUSES = ("Active", "ActiveUnderContract", "Pending", "Hold")


def listing_features(spark: SparkSession, root: str) -> DataFrame:
    """Current listings with numeric features and whether the listing sold."""
    from parcelflow.plans.listings import current_listings

    cur = current_listings(tables.listing_extracts(spark, root),
                           ["MlsStatus", "ListPrice", "OriginalListPrice", "LivingArea", "BedroomsTotal",
                            "BathroomsTotalInteger", "DaysOnMarket", "PropertyType", "ListingContractDate"])
    sold_keys = tables.sold_extracts(spark, root).select("ListingKey").distinct().withColumn("_sold", F.lit(1.0))

    def total(c):
        """A feature that is never null or NaN (missing reads as 0)."""
        return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))

    price = F.greatest(F.col("ListPrice"), F.lit(0.0))
    f = cur.join(sold_keys, "ListingKey", "left").select(
        "ListingKey", "MlsStatus",
        F.coalesce(F.col("_sold"), F.lit(0.0)).alias("label"),
        total(F.log1p(price)).alias("ln_price"),
        total(F.log1p(F.greatest(F.col("LivingArea"), F.lit(0.0)))).alias("ln_area"),
        total(F.col("BedroomsTotal")).alias("bedrooms"),
        total(F.col("BathroomsTotalInteger")).alias("bathrooms"),
        total(F.try_divide(F.col("ListPrice"), F.col("OriginalListPrice"))).alias("price_ratio"),
        total(F.greatest(F.col("DaysOnMarket"), F.lit(0.0))).alias("days_on_market"),
        total(F.col("PropertyType") == "Residential").alias("residential"),
        total(F.month("ListingContractDate")).alias("list_month"))
    return f


# Listing facts known while a listing is active; closing fields would leak the outcome.
FEATURES = ("ln_price", "ln_area", "bedrooms", "bathrooms", "price_ratio", "ln_days_on_market",
            "residential", "list_month")
# Ages in days at which finished listings are looked back on.
AGES = (0, 7, 14, 30, 60, 90, 120, 180, 270, 365)


def at_earlier_ages(finished: DataFrame) -> DataFrame:
    """Finished listings as they stood at each of AGES that they reached.

    The days on market of a finished listing are final, those of an active one go on. Only the days
    passed so far may therefore tell whether a listing will sell.
    """
    return (finished.withColumn("age", F.explode(F.array(*[F.lit(float(a)) for a in AGES])))
            .where("age <= days_on_market").withColumn("ln_days_on_market", F.log1p("age")).drop("age"))


def fit_close_model(train: DataFrame):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
    ]).fit(train)


def close_probability_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each active listing sells, from a logistic model fitted on listings
    whose outcome is known (no longer active), as they stood while they were active."""
    from pyspark.ml.functions import vector_to_array

    f = listing_features(spark, root)
    active = F.col("MlsStatus").isin(*ACTIVE_STATUSES)
    model = fit_close_model(at_earlier_ages(f.where(~active | F.col("MlsStatus").isNull())))
    scored = model.transform(f.where(active).withColumn("ln_days_on_market", F.log1p("days_on_market")))
    return scored.select("ListingKey", "MlsStatus",
                         vector_to_array("probability")[1].alias("close_probability"))


# ---------------------------------------------------------------- agent identity

def _agent_records(df: DataFrame, feed: str, role: str, member_id: str | None = None) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), F.col(f"{role}AgentFirstName").alias("first"),
                     F.col(f"{role}AgentLastName").alias("last"), F.col(f"{role}OfficeName").alias("office"),
                     (F.col(member_id) if member_id else F.lit(None).cast("string")).alias("member_id"))


def agent_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """One agent identity across name variants of listing agents (both feeds) and buyer agents.

    Names are stripped, upper-cased and cleared of middle initials. Agents of different offices
    often share a name, so a name is an identity within its office only; the buyer agents' member
    ids join the offices an agent worked for. Output: one row per raw variant with its ``agent_id``.
    """
    sold = tables.sold_extracts(spark, root)
    recs = (_agent_records(sold, "sold", "List")
            .unionByName(_agent_records(sold, "bought", "Buyer", "BuyerAgentMlsId"))
            .unionByName(_agent_records(tables.listing_extracts(spark, root), "listed", "List")))
    return resolve_agents(recs)


def resolve_agents(recs: DataFrame) -> DataFrame:
    """Agent identities for records with ``feed, first, last, office, member_id``.

    A record without a first name takes the only one that its last name has in its office, if there
    is exactly one. A record without a member id takes the only one of its name and office, if there
    is exactly one; else name and office are its identity. Records without a last name are left out.
    """
    variants = recs.groupBy("feed", "first", "last", "office", "member_id").agg(F.count(F.lit(1)).alias("records"))
    norm_last = F.upper(F.regexp_replace(F.expr(strip_sql(ident("last"))), INNER_SPACE, " "))
    tokens = F.split(F.upper(F.expr(strip_sql(ident("first")))), INNER_SPACE)
    given = F.filter(tokens, lambda t: ~t.rlike(r"^[A-Z]\.?$") & (t != ""))
    v = variants.select("*", norm_last.alias("last_n"), F.try_element_at(given, F.lit(1)).alias("first_n"),
                        F.upper(F.expr(strip_sql(ident("office")))).alias("office_n"),
                        F.nullif(F.upper(F.expr(strip_sql(ident("member_id")))), F.lit("")).alias("member_n")).where(
        F.col("last_n").isNotNull() & (F.col("last_n") != ""))
    only = lambda c: F.when(F.min(c) == F.max(c), F.min(c))
    first_names = v.groupBy("last_n", "office_n").agg(only("first_n").alias("_only_first"))
    named = (v.join(first_names, ["last_n", "office_n"], "left")
             .withColumn("_first", F.coalesce("first_n", "_only_first"))
             .withColumn("_desk", F.concat_ws("|", "last_n", F.coalesce("_first", F.lit("?")),
                                              F.coalesce("office_n", F.lit("?")))))
    members = named.groupBy("_desk").agg(only("member_n").alias("_only_member"))
    identity = F.coalesce("member_n", "_only_member", "_desk")
    return named.join(members, "_desk").select(
        F.xxhash64(identity).alias("agent_id"), F.col("last_n").alias("last_name"),
        F.col("_first").alias("first_name"), "feed", "first", "last", "office", "member_id", "records")
