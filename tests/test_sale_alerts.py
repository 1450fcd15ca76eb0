"""Alerts from two streams: matches, bounds, restarts."""

from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.sources import tables
from parcelflow.streaming import sale_alerts


def land(df, path, months):
    for m in sorted(months):
        df.where(file_month("source_file") == m).write.mode("append").parquet(path)


def expected(listed, sold):
    """The same alerts by a plain join of both tables."""
    both = sale_alerts.matches(listed, sold)
    sale = ["ListingKey", "ListPrice", "CloseDate", "ClosePrice"]
    first = both.groupBy(*sale).agg(F.min(F.greatest("listed_at", "sold_at")).alias("t"))
    return {(*r[:4], r[4]) for r in first.select(*sale, sale_alerts.month_of_time(F.col("t"))).collect()}


def test_a_stopped_stream_goes_on_and_either_side_may_lead(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    listed = tables.listing_extracts(spark, root).select("source_file", "ListingKey", "ListPrice")
    sold = tables.sold_extracts(spark, root).select("source_file", "ListingKey", "CloseDate", "ClosePrice")
    months = sorted(r[0] for r in listed.select(file_month("source_file")).distinct().collect())
    args = [f"{scratch}/{x}" for x in ("listed", "sold", "checkpoint", "out")]
    land(listed, args[0], months[:12])
    land(sold, args[1], months[:3])
    assert sale_alerts.run(spark, *args, files_per_trigger=2).count() > 0
    land(sold, args[1], months[3:])
    land(listed, args[0], months[12:])
    found = sale_alerts.run(spark, *args, files_per_trigger=5)
    assert {tuple(r)[:5] for r in found.collect()} == expected(listed, sold)
    assert sale_alerts.run(spark, *args).count() == found.count()


def test_alerts_of_made_up_rows(spark, scratch):
    listed = [("listed202401.csv", 1, "$100"), ("listed202405.csv", 2, "0"), ("listed202012.csv", 3, "5"), ("listed202402.csv", 1, "100.0")]
    sold = [("sold202403.csv", 1, "2024-03-01", "90"), ("sold202404.csv", 1, "3/1/2024", "$90"), ("sold202403.csv", 2, None, "7"),
            ("sold202402.csv", 2, "2024-02-01", "7"), ("sold202401.csv", 3, "2024-01-05", "5")]
    for name, rows, columns in (("listed", listed, "ListPrice string"), ("sold", sold, "CloseDate string, ClosePrice string")):
        df = spark.createDataFrame(rows, f"source_file string, ListingKey long, {columns}")
        land(df, f"{scratch}/{name}", {r[0][-10:-4] for r in rows})
    found = sale_alerts.run(spark, f"{scratch}/listed", f"{scratch}/sold", f"{scratch}/c", f"{scratch}/o", files_per_trigger=1)
    assert sorted((r.ListingKey, str(r.CloseDate), r.alert_month, r.sale_to_list) for r in found.collect()) == [
        (1, "2024-03-01", "2024-03", 0.9), (2, "None", "2024-05", None)]


def test_no_batch_runs_only_to_drop_old_rows(spark, scratch):
    # Made-up rows: the second file's month lets the first one's rows leave the state.
    for month in ("201801", "202401"):
        spark.createDataFrame([(f"listed{month}.csv", 1, "100")], "source_file string, ListingKey long, ListPrice string").write.mode("append").parquet(f"{scratch}/listed")
        spark.createDataFrame([(f"sold{month}.csv", 1, f"{month[:4]}-01-09", "90")], "source_file string, ListingKey long, CloseDate string, ClosePrice string").write.mode("append").parquet(f"{scratch}/sold")
    before = {name: spark.conf.get(name) for name in sale_alerts.SETTINGS}
    query = sale_alerts.start(spark, *(f"{scratch}/{x}" for x in ("listed", "sold", "c", "o")))
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if "addBatch" in p.durationMs] == [4]
    assert sale_alerts.alerts(spark, f"{scratch}/o").count() == 2
    assert {name: spark.conf.get(name) for name in sale_alerts.SETTINGS} == before
