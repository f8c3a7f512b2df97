"""Sources and sinks: declared schemas, readers, writers and the claim-line merge."""
