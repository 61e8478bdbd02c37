"""Nightly runs over a growing landing folder, campaign journeys and look-ups in the word index."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.plans import journeys, warehouse, word_index
from starlens.plans.feeds import invalid_lines, valid_rows
from starlens.plans.warehouse import committed_runs, file_log, nightly_run

HEADER = "CONVERSION_ID,TIME_ID,DATE_ID,USER_ID,PIN_ID,CAMPAIGN_ID,MERCHANT_ID,CATEGORY_ID,EVENT_TYPE_ID,CONVERSION_VALUE,CONVERSION_COUNT,"


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write("\n".join(lines) + "\n")


def conversion(number, value="5"):
    return f"{number},1,20251201,1,1,1,2001,1,PURCHASE,{value},1" + ("" if "," in value else ",")


def logged(spark, folder):
    return {os.path.basename(r.file_name): (r.status, r.data_lines, r.rows_loaded, r.rows_rejected, r.revenue and float(r.revenue))
            for r in file_log(spark, folder).collect()}


def test_each_landed_file_is_loaded_once(spark, scratch_dir, sf001, monkeypatch):
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    land(f"{landing}/conversions", "a.csv", [HEADER, conversion(1, "5,25"), conversion(2), "", "3,cut"])
    land(f"{landing}/conversions", "b.csv", [HEADER, conversion(1, "5,25"), conversion(2), "", "3,cut"])
    land(f"{landing}/snapshots", "s.csv", ["DATE_ID,CAMPAIGN_ID,CATEGORY_ID,MERCHANT_ID,TOTAL_REVENUE,TOTAL_CONVERSIONS,SNAPSHOT_DATE,",
                                           "20251201,1,1,2001,7,2,02/12/2025,"])
    reports = nightly_run(spark, landing, sf001, store)
    first = {"a.csv": ("loaded", 3, 2, 1, 10.25), "b.csv": ("copy", 3, 0, 0, None), "s.csv": ("loaded", 1, 1, 0, 7.0)}
    assert logged(spark, store) == first
    assert nightly_run(spark, landing, sf001, store) == reports and logged(spark, store) == first

    land(f"{landing}/conversions", "c.csv", [HEADER, conversion(4)])
    land(f"{landing}/conversions", "d.csv", [HEADER, conversion(1, "5,25"), conversion(2), "", "3,cut"])
    # A run that is stopped after it has written its rows, but before it is committed, counts for nothing.
    save = warehouse._save_run

    def stopped(*args):
        save(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(warehouse, "_save_run", stopped)
    with pytest.raises(KeyboardInterrupt):
        nightly_run(spark, landing, sf001, store)
    assert logged(spark, store) == first
    monkeypatch.setattr(warehouse, "_save_run", save)
    newer = nightly_run(spark, landing, sf001, store)
    assert newer != reports
    assert logged(spark, store) == first | {"c.csv": ("loaded", 1, 1, 0, 5.0), "d.csv": ("copy", 3, 0, 0, None)}
    runs = committed_runs(spark, store)
    rows = valid_rows(spark, "conversions", *[f"{run}/conversions" for run in runs])
    assert sorted(r.conversion_id for r in rows.collect()) == [1, 2, 4]
    assert [r.line for r in invalid_lines(spark, "conversions", *[f"{run}/conversions" for run in runs]).collect()] == ["3,cut"]
    assert float(spark.read.parquet(f"{newer}/report_merchant").agg(F.sum("total_revenue")).first()[0] or 0) in (0.0, 15.25)


def purchase_chance(paths, without=None):
    """Chance to reach a purchase in the chain of ``paths``, by following it step by step."""
    steps = {}
    for path in paths:
        for source, target in zip(["start", *path], path):
            steps.setdefault(source, []).append(target)
        if path[-1:] != ["bought"]:
            steps.setdefault(path[-1], []).append("lost")
    here, bought = {"start": 1.0}, 0.0
    for _ in range(2000):
        following = {}
        for state, share in here.items():
            for target in steps[state]:
                part = share / len(steps[state])
                if target == "bought":
                    bought += part
                elif target not in ("lost", without):
                    following[target] = following.get(target, 0) + part
        here = following
    return bought


def test_removal_effects_equal_those_of_the_chain_without_each_campaign(spark):
    rng = np.random.default_rng(5)
    rows, paths, number = [], [], 0
    for user in range(12):
        path = []
        for day in sorted(rng.integers(1, 28, 9)):
            number += 1
            campaign = int(rng.integers(1, 6))
            bought = campaign != 5 and rng.random() < 0.3
            rows.append((number, user, campaign, "PURCHASE" if bought else "PAGE_VISIT", f"2025-01-{day:02d} 10:00:00"))
            path.append("bought" if bought else campaign)
            if bought:
                paths.append(path)
                path = []
        if path:
            paths.append(path)
    rows.append((999, None, 77, "PURCHASE", "2025-01-01 10:00:00"))
    events = spark.createDataFrame(rows, "event_id long, user_id long, campaign_id long, event_type string, t string").withColumn(
        "event_ts", F.to_timestamp("t"))
    found = {r.campaign_id: r for r in journeys.multi_touch_attribution(events).collect()}
    whole = purchase_chance(paths)
    effects = {c: 1 - purchase_chance(paths, c) / whole for c in {c for p in paths for c in p if c != "bought"}}
    purchases = sum(p[-1] == "bought" for p in paths)
    assert found.keys() == effects.keys()
    for campaign, effect in effects.items():
        assert found[campaign].removal_effect == pytest.approx(effect, abs=1e-9)
        assert found[campaign].attributed_purchases == pytest.approx(purchases * effect / sum(effects.values()), abs=1e-6)
        assert found[campaign].visits == sum(p.count(campaign) for p in paths)
    assert journeys.multi_touch_attribution(events.limit(0)).count() == 0
    with pytest.raises(Exception, match="at most 2 are allowed"):
        journeys.multi_touch_attribution(events, max_campaigns=2).collect()


def test_lines_are_found_by_all_their_words(spark, scratch_dir):
    lines = spark.createDataFrame([("a", 1, "L'eau claire"), ("a", 2, "claire, eau! eau"), ("b", 1, "eau"), ("b", 2, None)],
                                  "file_name string, line_no int, line string")
    index = word_index.write_word_index(lines, f"{scratch_dir}/index")
    assert {tuple(r) for r in word_index.find_lines(index, "EAU claire").collect()} == {("a", 1), ("a", 2)}
    assert {tuple(r) for r in word_index.find_lines(index, "l'eau").collect()} == {("a", 1)}
    assert word_index.find_lines(index, "absent").count() == 0
    with pytest.raises(ValueError):
        word_index.find_lines(index, " ?! ")
