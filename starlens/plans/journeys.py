"""Credit for purchases shared among all campaigns a user visited on the way.

Visits and purchases form a Markov chain over campaigns. A campaign's removal effect is the share of purchases that
would be lost if every step into it led nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.tables import read_table

MAX_CAMPAIGNS = 5000


def campaign_steps(events: DataFrame) -> DataFrame:
    """``source, target, steps``: how often users went from one campaign to the next.

    A null ``source`` is the start of a journey; a null ``target`` is a purchase. Journeys that end without one have no last
    step here. Rows without a user, and visits without a campaign, don't count. Events are ordered within one day of one user; a
    table with one row per user and active day links the days.
    """
    known = events.where("user_id is not null and (event_type = 'PURCHASE' or event_type = 'PAGE_VISIT' and campaign_id is not null)").select(
        "user_id", F.to_date("event_ts").alias("day"), F.struct("event_ts", "event_id").alias("at"),
        F.when(F.col("event_type") == "PAGE_VISIT", F.col("campaign_id")).alias("target"))
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    linked = known.select("*", F.row_number().over(in_day).alias("place"), F.lag("target").over(in_day).alias("source"))
    days = known.groupBy("user_id", "day").agg(F.max_by("target", "at").alias("last"))
    before = days.select("user_id", "day", F.lag("last").over(Window.partitionBy("user_id").orderBy("day")).alias("carried"))
    steps = linked.join(before, ["user_id", "day"]).select(
        F.when(F.col("place") == 1, F.col("carried")).otherwise(F.col("source")).alias("source"), "target")
    return steps.groupBy("source", "target").agg(F.count(F.lit(1)).alias("steps"))


def multi_touch_attribution(events: DataFrame, max_campaigns: int = MAX_CAMPAIGNS) -> DataFrame:
    """``campaign_id, visits, removal_effect, attributed_purchases`` for every visited campaign.

    ``attributed_purchases`` shares out the purchases of known users by removal effect; it is 0 if no campaign has any. Spark reduces
    the events to one row per pair of campaigns; one task solves the chain of these. More than ``max_campaigns`` campaigns are
    an error, as memory grows with their square. No visits give no rows.
    """
    def removal_effects(visits: np.ndarray, starts: np.ndarray, between: np.ndarray, bought: np.ndarray,
                        bought_at_once: float) -> np.ndarray:
        """Share of purchases lost without each campaign.

        ``visits`` are the steps leaving each campaign, ``between`` those from campaign to campaign and ``bought`` those to a purchase;
        ``starts`` are the journeys that start with each campaign and ``bought_at_once`` those that start with a purchase.
        """
        journeys = starts.sum() + bought_at_once
        expected = np.linalg.inv(np.eye(len(visits)) - between / visits[:, None])  # visits to each campaign, from each campaign
        buys = expected @ (bought / visits)
        total = (starts @ buys + bought_at_once) / journeys
        # Purchases on the way through a campaign: the chance to get there at all, times the chance to buy from there.
        reached = (starts / journeys) @ expected / np.diag(expected)
        return reached * buys / total if total > 0 else np.zeros(len(visits))

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = pd.concat([pd.DataFrame({"source": [], "target": [], "steps": []}), *parts])
        into = steps[steps.target.notna()]
        campaigns = np.sort(into.target.unique()).astype("int64")
        if len(campaigns) > max_campaigns:
            raise ValueError(f"{len(campaigns)} campaigns; at most {max_campaigns} are allowed")
        if not len(campaigns):
            return
        at = {c: i for i, c in enumerate(campaigns)}
        starts, bought, between = np.zeros(len(at)), np.zeros(len(at)), np.zeros((len(at), len(at)))
        at_once = 0.0
        for source, target, count in steps.itertuples(index=False):
            if pd.isna(source) and pd.isna(target):
                at_once += count
            elif pd.isna(source):
                starts[at[target]] += count
            elif pd.isna(target):
                bought[at[source]] += count
            else:
                between[at[source], at[target]] += count
        visits = starts + between.sum(axis=0)
        effect = removal_effects(visits, starts, between, bought, at_once)
        # Campaigns that no purchase passes through may be left with a rounding error.
        effect = np.where(effect > 1e-12, effect, 0.0)
        purchases = bought.sum() + at_once
        credit = effect / effect.sum() * purchases if effect.sum() > 0 else effect
        yield pd.DataFrame({"campaign_id": campaigns, "visits": visits.astype("int64"), "removal_effect": effect, "attributed_purchases": credit})

    return campaign_steps(events).coalesce(1).mapInPandas(
        solve, "campaign_id bigint, visits bigint, removal_effect double, attributed_purchases double")


def run_multi_touch_attribution(spark: SparkSession, base: str) -> DataFrame:
    return multi_touch_attribution(read_table(spark, base, "visit_events"))
