"""Sinks: dated snapshot tables, report and JSON exports, JDBC writes, feature dictionary."""
