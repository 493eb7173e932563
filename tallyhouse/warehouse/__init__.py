"""The loan warehouse: landing tables, bronze views, silver and gold tables, and pipeline runs."""
