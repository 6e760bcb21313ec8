"""Column-level functions: scalar expressions and schema-driven column selection."""
