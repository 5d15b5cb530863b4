"""Whole jobs and reports over stored tables; each takes a data folder."""
