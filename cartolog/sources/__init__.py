"""Readers and writers: the typed changeset store, raw changeset XML, period
manifests, GeoJSON feature lines, decoded map entities, PBF extracts and the
CSV / XML / Parquet sinks."""
