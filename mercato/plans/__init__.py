"""The jobs: loading, dashboard views, derived reports and category upkeep."""
