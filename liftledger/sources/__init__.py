"""Sources and sinks: the paginated API, landed JSON, keyed tables, report folders, CSV and JDBC."""
