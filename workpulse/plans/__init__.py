"""Composed jobs: enrichment, reports, lake refresh and table layout."""
