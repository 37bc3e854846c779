"""Lazily built inputs shared by the jobs.

``Inputs(spark, data_dir)`` reads the raw tables under ``data_dir`` and
exposes each cleaned table as a lazily built DataFrame. Nothing is computed
until a job asks for a result; tables used by several results of one job are
reused within that job's plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import affordability as aff_ops
from pricelens.operators import cleaning
from pricelens.sources.tables import condensed, read_table


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def code_maps(self) -> DataFrame:
        return self.raw("code_maps")

    @cached_property
    def rates(self) -> DataFrame:
        quotes = self.raw("fx_quotes")
        return condensed(cleaning.clean_fx(quotes), quotes)

    @cached_property
    def wages(self) -> DataFrame:
        payloads = self.raw("wage_payloads")
        return condensed(cleaning.clean_wages(payloads, self.code_maps), payloads)

    @cached_property
    def offers(self) -> DataFrame:
        return cleaning.current_offers(self.raw("plan_offers"))

    @cached_property
    def priced_subs(self) -> DataFrame:
        return cleaning.price_subscriptions(self.offers, self.code_maps, self.rates,
                                            self.raw("price_rules"))

    @cached_property
    def subs(self) -> DataFrame:
        return cleaning.clean_subscriptions(self.priced_subs, self.code_maps)

    @cached_property
    def aff(self) -> DataFrame:
        return aff_ops.affordability(self.subs, self.wages)

    @cached_property
    def listings(self) -> DataFrame:
        return cleaning.current_listings(self.raw("store_listings"))

    @cached_property
    def priced_games(self) -> DataFrame:
        return cleaning.price_games(self.listings, self.code_maps, self.rates)

    @cached_property
    def games(self) -> DataFrame:
        return cleaning.clean_games(self.priced_games, self.code_maps)

    @cached_property
    def payoff(self) -> DataFrame:
        return aff_ops.game_payoff(self.games, self.code_maps, self.wages)

    @cached_property
    def payoff_view(self) -> DataFrame:
        return aff_ops.payoff_table(self.payoff)
