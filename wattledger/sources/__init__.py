"""Readers and writers for input tables, persisted tables and workbook folders."""
