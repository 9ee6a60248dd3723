"""Readers for stored tables, paginated ERP responses, raw sales exports and relational databases."""
