"""Sources and sinks: the record history, CSV uploads, the record topic, reports."""
