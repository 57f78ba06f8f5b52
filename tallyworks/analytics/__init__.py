"""Exact analyses of the results: races, geography and parties.

Candidates are identified by ballot number, regardless of how their names are spelled. Votes are
aggregated first, so a window partition holds only one contest's candidates (per hour or day for
time series) and never grows with the number of sections.
"""
