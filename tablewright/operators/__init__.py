"""Table-agnostic DataFrame operators. Each takes its columns and settings as arguments.

Null, NaN and infinite values are all treated as missing. Operators that fit statistics read their input
more than once, so it must be deterministic; use ``scratch.materialize`` to guarantee this.
"""
