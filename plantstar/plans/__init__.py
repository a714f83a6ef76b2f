"""Warehouse jobs: dimensions, facts, reports, audits and their entry points."""
