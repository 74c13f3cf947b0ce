"""Sources and sinks: text folders, captured lines, reports and listings."""
