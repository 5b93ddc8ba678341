"""Sources and sinks: tables, requests, fetching, response parsing, backups and JDBC."""
