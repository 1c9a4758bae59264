"""Readers and writers for raw tables, XLSX workbooks, exports and stored results."""
