"""Warehouse jobs: silver, gold, checks, reports and mining."""
