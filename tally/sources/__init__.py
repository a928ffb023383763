"""Sources and sinks: named tables, line parsers, stored files and atomic text/table writers."""
