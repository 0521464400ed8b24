"""The airline ticket-sales warehouse: model specs, the build, and named jobs."""
