"""Full and incremental jobs that build the lake's bronze, silver, gold and analysis tables."""
