"""Column-level helpers shared by the operators and the feature queries."""
