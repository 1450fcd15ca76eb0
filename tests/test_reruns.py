"""Jobs that run again, on changed input or from a new checkpoint."""

from pyspark.sql import functions as F

from parcelflow.plans.models import resolve_agents
from parcelflow.sources import tables
from parcelflow.streaming import listing_upsert


def test_a_new_checkpoint_loses_no_listing(spark, data_root, scratch):
    listed = tables.listing_extracts(spark, f"{data_root}/sf0.001")
    half = F.col("ListingKey") % 2 == 0
    listed.where(half).write.parquet(f"{scratch}/a")
    listed.where(~half).write.parquet(f"{scratch}/b")
    listing_upsert.run(spark, f"{scratch}/a", f"{scratch}/first", f"{scratch}/table")
    found = listing_upsert.run(spark, f"{scratch}/b", f"{scratch}/second", f"{scratch}/table")
    assert found.count() == listed.select("ListingKey").distinct().count()


def test_table_reads_are_plain_scans(spark, data_root):
    plan = tables.sold_extracts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_blank_first_names_and_initials_stop_nothing(spark):
    # Made-up agents.
    rows = [("sold", "J.", "Marlowe", "North", "m1"), ("sold", "", "Marlowe", "North", None),
            ("listed", "June", "Marlowe", "North", None)]
    schema = "feed string, first string, last string, office string, member_id string"
    assert resolve_agents(spark.createDataFrame(rows, schema)).count()


def test_a_changed_rule_shows_at_once(spark, data_root, monkeypatch):
    from parcelflow.plans import cleaning, sold

    before = {r.flag: r.true_count for r in cleaning.sold_flag_report(spark, f"{data_root}/sf0.001").collect()}
    rules = sold.apply_rules
    monkeypatch.setattr(sold, "apply_rules", lambda df, r: rules(df, r).withColumn("missing_close_date_flag", F.lit(False)))
    after = {r.flag: r.true_count for r in cleaning.sold_flag_report(spark, f"{data_root}/sf0.001").collect()}
    assert before["missing_close_date_flag"] > 0 and after["missing_close_date_flag"] == 0
