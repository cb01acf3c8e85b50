"""Whole jobs: prepare, convert, audit and backfill, plus query entry points."""
