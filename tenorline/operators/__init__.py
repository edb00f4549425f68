"""DataFrame transformations.

Data volume scales with the number of economies and polls, not days. A *series* (one maturity,
spread or indicator of one economy) has at most one row per calendar day, so it fits in one task.
Any other group (a maturity, a year, the polls of one series) can hold a large share of all rows;
to avoid skew, it is pre-aggregated before the shuffle or split across partitions.
"""
