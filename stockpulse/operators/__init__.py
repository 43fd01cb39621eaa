"""Reusable DataFrame operators: keep-first/last, dense numbering, top-k,
date-range joins and the keyed changelog table used as an upsert sink."""
