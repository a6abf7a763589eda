"""Sources and sinks: landed payloads, the indicator catalog and stage tables."""
