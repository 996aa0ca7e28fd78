"""Building blocks that know nothing about text: skew-safe joins, ranking, scratch space and running actions."""
