"""cartolog: Spark jobs for map-edit (changeset) history and map-feature analytics.

The package is a set of DataFrame functions.  Readers in ``sources`` turn raw
inputs (the typed changeset store, raw changeset XML, period manifests,
GeoJSON feature lines and decoded map entities) into DataFrames; the
``operators`` modules transform them; ``plans`` composes whole builds
(rebuild, check, export, refresh); ``streaming`` holds the feed jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
