"""Distributed operators shared by the reports: skew handling, ordered scans, spatial joins and graph algorithms."""
