"""Reports on orders, finance, staff, browsing, clients and items.

Each report has a DataFrame transformation, which can run on the published tables, and a job that reads the sources.
"""
