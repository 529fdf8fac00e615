"""Row-level column helpers: names, predicates, rounding and text cells."""
