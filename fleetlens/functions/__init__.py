"""Column-expression helpers: rounding rules, safe ratios, threshold bands."""
