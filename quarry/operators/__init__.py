"""Reusable DataFrame operators: aggregation, ordering, statistics, entropy, neighbours, text, graphs, models, skew."""
