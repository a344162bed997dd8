"""Jobs over the decoded map extract (nodes, ways, relations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartolog.operators import entities as en
from cartolog.operators.export_rules import entities_without_feature
from cartolog.operators.feature_export import entities_to_features
from cartolog.operators.graph import road_network_components
from cartolog.operators.multipolygons import assemble_multipolygons
from cartolog.plans.inputs import Inputs
from cartolog.session import shared_dir
from cartolog.sources.entities import read_entities
from cartolog.sources.pbf import read_pbf


def filter_entity_tags_job(spark: SparkSession, base: str) -> DataFrame:
    """Every entity with export-excluded tag keys removed."""
    return en.filter_entity_tags(*read_entities(spark, base)).drop("changeset")


def classify_ways_job(spark: SparkSession, base: str) -> DataFrame:
    """Line / area decision for every tagged way."""
    _, ways, _ = read_entities(spark, base)
    return en.classify_ways(ways)


def assemble_way_geometry_job(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates of every fully resolved way."""
    nodes, ways, _ = read_entities(spark, base)
    return en.assemble_way_geometry(ways, nodes)


def way_lengths_job(spark: SparkSession, base: str) -> DataFrame:
    """Spherical length of every fully resolved way."""
    nodes, ways, _ = read_entities(spark, base)
    return en.way_lengths(ways, nodes)


def assemble_multipolygons_job(spark: SparkSession, base: str) -> DataFrame:
    """Polygons with holes from multipolygon and boundary relations."""
    nodes, ways, relations = read_entities(spark, base)
    return assemble_multipolygons(relations, ways, nodes)


def entities_to_features_job(spark: SparkSession, base: str) -> DataFrame:
    """GeoJSON-line features from the decoded extract."""
    return entities_to_features(*read_entities(spark, base))


def entities_without_feature_job(spark: SparkSession, base: str) -> DataFrame:
    """Tagged ways and relations that the feature export drops, with the reason."""
    return entities_without_feature(*read_entities(spark, base))


def dangling_references_job(spark: SparkSession, base: str) -> DataFrame:
    """References to entities absent from the extract."""
    return en.dangling_references(*read_entities(spark, base))


def road_network_components_job(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of highway ways."""
    shared_dir(spark)
    _, ways, _ = read_entities(spark, base)
    return road_network_components(ways)


def untagged_orphan_nodes_job(spark: SparkSession, base: str) -> DataFrame:
    """Untagged nodes used by nothing."""
    return en.untagged_orphan_nodes(*read_entities(spark, base))


def node_density_grid_job(spark: SparkSession, base: str) -> DataFrame:
    """Nodes per 0.1-degree cell."""
    nodes, _, _ = read_entities(spark, base)
    return en.node_density_grid(nodes)


def entity_amenity_editors_job(spark: SparkSession, base: str) -> DataFrame:
    """Amenity entities with their changeset's editor label."""
    i = Inputs(spark, base)
    entities = en.filter_entity_tags(*read_entities(spark, base))
    return en.entity_amenity_editors(entities, i.clean)


def read_pbf_extract_job(spark: SparkSession, base: str) -> DataFrame:
    """Entities decoded from the PBF extract files (``*.pbf``) in a folder."""
    return read_pbf(spark, base)
