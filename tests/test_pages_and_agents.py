"""Page extracts against a plain-Python reading of the pages; agent identity on variants."""

import datetime as dt
import json
import os

import pandas as pd

from parcelflow.plans import models
from parcelflow.sources import tables


def brute_force_extract(pages: pd.DataFrame, feed: str) -> list[tuple]:
    ok = []
    for _, p in pages[(pages.feed == feed) & (pages.http_status == 200)].iterrows():
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        if isinstance(body, dict):
            ok.append((p.window_start, p.page_no, p.page_id, body))
    first = {}
    for w, n, pid, body in ok:
        if (w, n) not in first or pid < first[(w, n)][0]:
            first[(w, n)] = (pid, body)
    rows = []
    for (w, _), (pid, body) in first.items():
        start = pd.Timestamp(w).date().replace(day=1)
        end = (pd.Timestamp(start) + pd.offsets.MonthBegin(1)).date()
        for rec in body.get("value") or []:
            d = rec.get("CloseDate") if feed == "sold" else rec.get("ListingContractDate")
            try:
                day = dt.date.fromisoformat(str(d)[:10]) if d else None
            except ValueError:
                day = None
            if day is None or not (start <= day < end):
                continue
            if feed == "sold" and rec.get("MlsStatus") != "Closed":
                continue
            price = rec.get("ClosePrice")
            rows.append((start.strftime("%Y%m"), pid, int(rec["ListingKey"]), None if price is None else float(price)))
    return sorted(rows, key=lambda r: (r[0], r[1], r[2], -1 if r[3] is None else r[3]))


def test_agent_variants_resolve_to_one_identity(spark):
    # Made-up agent names for the test.
    recs = spark.createDataFrame([(*r, None) for r in [
        ("sold", "Maya", "Okafor", "Harbor Homes"), ("listed", " maya ", "OKAFOR ", "Harbor Homes"),
        ("sold", "Maya J.", "Okafor", "Harbor Homes"), ("sold", None, "Okafor", "Harbor Homes"),
        ("sold", "Sven", "Okafor", "Lakeside"), ("sold", None, "Okafor", "Lakeside"),
        ("sold", "Ana", "Ruiz", "Lakeside"), ("sold", "Luis", "Ruiz", "Lakeside"), ("sold", None, "Ruiz", "Lakeside"),
    ]], "feed string, first string, last string, office string, member_id string")
    out = {(r.feed, r.first, r.last, r.office): r.agent_id for r in models.resolve_agents(recs).collect()}
    maya = {out[("sold", "Maya", "Okafor", "Harbor Homes")], out[("listed", " maya ", "OKAFOR ", "Harbor Homes")],
            out[("sold", "Maya J.", "Okafor", "Harbor Homes")], out[("sold", None, "Okafor", "Harbor Homes")]}
    assert len(maya) == 1
    assert out[("sold", None, "Okafor", "Lakeside")] == out[("sold", "Sven", "Okafor", "Lakeside")]
    assert out[("sold", None, "Okafor", "Lakeside")] not in maya
    ambiguous = out[("sold", None, "Ruiz", "Lakeside")]
    assert ambiguous not in {out[("sold", "Ana", "Ruiz", "Lakeside")], out[("sold", "Luis", "Ruiz", "Lakeside")]}


def test_member_ids_join_offices_and_part_namesakes(spark):
    # Made-up agent names for the test.
    recs = spark.createDataFrame([
        ("bought", "Noor", "Haas", "Harbor Homes", "M1"), ("bought", "Noor", "Haas", "Lakeside", "M1 "),
        ("sold", "NOOR", "Haas", "Lakeside", None), ("sold", "Noor", "Haas", "Hilltop", None),
        ("bought", "Lee", "Park", "Hilltop", "M2"), ("bought", "Lee", "Park", "Hilltop", "M3"),
        ("sold", "Lee", "Park", "Hilltop", None), ("sold", "Lee", None, "Hilltop", "M3"), ("sold", "Lee", "Park", None, None),
    ], "feed string, first string, last string, office string, member_id string")
    rows = models.resolve_agents(recs).collect()
    found = {(r.feed, r.first, r.last, r.office, r.member_id): r.agent_id for r in rows}
    ids = [found.get(tuple(r)) for r in recs.collect()]
    assert ids[0] == ids[1] == ids[2] != ids[3]
    assert len({ids[4], ids[5], ids[6], ids[8]}) == 4 and ids[7] is None


def test_agents_agree_with_their_email_addresses(spark, data_root):
    """Addresses take no part in the resolution, so they show how right it is."""
    root = os.path.join(data_root, "sf0.01")
    agents = models.agent_entity_resolution(spark, root).where("feed = 'sold'").toPandas()
    sold = tables.sold_extracts(spark, root).selectExpr(
        "ListAgentFirstName first", "ListAgentLastName last", "ListOfficeName office",
        "lower(trim(ListAgentEmail)) email").where("email like '%@%'").toPandas()
    both = sold.merge(agents, on=["first", "last", "office"])
    assert len(both) > 0.9 * len(sold)
    pairs = both.groupby(["agent_id", "email"]).size()
    for side in ("agent_id", "email"):
        assert pairs.groupby(side).max().sum() > 0.95 * len(both)
