"""Sources and sinks: declared-schema table readers, CSV feeds and JSON documents."""
