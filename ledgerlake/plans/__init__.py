"""Whole jobs: the warehouse build and refresh, reports, dashboard datasets and monitoring."""
