"""Decoded map entities: nodes, ways and relations with tags and changeset ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartolog.session import table_path


def read_entities(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(nodes, ways, relations) tables of a table folder."""
    return tuple(spark.read.parquet(table_path(base, n)) for n in ("osm_nodes", "osm_ways", "osm_relations"))


def store_node_positions(nodes: DataFrame, table: str, buckets: int) -> DataFrame:
    """Save node positions as the catalog table ``table``, dealt into ``buckets`` by id.

    Way geometry built from this table moves only the ways' references; the
    nodes stay where they are in every later run.  About a gigabyte to a bucket
    is a good size.
    """
    nodes.select("id", "lon", "lat").repartition(buckets, "id").write.bucketBy(buckets, "id").sortBy("id").saveAsTable(table)
    return nodes.sparkSession.table(table)
