"""Composed jobs over the catalog tables (restore plans, requests, scripts, reports,
trends, purges, catalog loads) and the reference SQL that states their results."""
