"""DataFrame transformations: extraction, cleaning, reconciliation, dashboard metrics and profiling."""
