"""Composite jobs that know the domain's column names: facts, star schema, reports."""
