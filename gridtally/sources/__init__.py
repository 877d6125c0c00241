"""Readers and writers for report folders, intermediate CSV files, tables, databases and topics."""
