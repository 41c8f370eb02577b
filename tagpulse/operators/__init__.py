"""DataFrame-to-DataFrame operators.  Each works on tables and on streams
unless its docstring says otherwise."""
