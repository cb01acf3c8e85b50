"""Sources and sinks: the raw archive, decoded values, output stores, slabs."""
