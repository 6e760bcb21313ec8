"""Relational operators built from DataFrame primitives: windows, statistics, ranks, joins."""
