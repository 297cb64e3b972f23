"""Column-level expressions, written as Spark SQL fragments.

Each function takes and returns SQL text, so the same definition works in ``selectExpr``, ``F.expr``
and catalog view definitions. Arguments must be column names, function calls or parenthesized expressions.

Predicates reference their argument as few times as possible: when Catalyst pushes a filter down to the scan,
derived staging columns are recomputed for every reference.
"""
