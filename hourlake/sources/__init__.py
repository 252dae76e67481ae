"""Sources and sinks: declared-schema table readers, the landing step, requests and the fetch."""
