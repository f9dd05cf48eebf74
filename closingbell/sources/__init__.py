"""Sources: table scans and vendor feed parsers."""
