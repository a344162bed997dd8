"""Shared derived inputs of the jobs, built lazily from one table folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartolog.operators import changesets as cs
from cartolog.session import table_path, use_utc
from cartolog.sources.store import read_store


class Inputs:
    """The project's tables in ``base`` and the models every report starts from."""

    def __init__(self, spark: SparkSession, base: str):
        use_utc(spark)
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base, name))

    @cached_property
    def store(self) -> DataFrame:
        return read_store(self.spark, self.base)

    @cached_property
    def normalized(self) -> DataFrame:
        return cs.normalize_changesets(self.store)

    @cached_property
    def clean(self) -> DataFrame:
        return cs.clean_changesets(self.normalized)

    @cached_property
    def facts(self) -> DataFrame:
        return cs.changeset_facts(self.normalized)

    @cached_property
    def firsts(self) -> DataFrame:
        return cs.user_first_changeset(self.clean)
