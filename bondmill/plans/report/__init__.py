"""The management report: its three chart series and its indicator table."""
