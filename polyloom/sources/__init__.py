"""Readers and writers for tables, files, archives, workbooks, web pages, paginated REST APIs and SQL databases."""
