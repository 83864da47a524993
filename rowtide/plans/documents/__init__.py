"""Flatten nested documents into tables, validate the results and rebuild documents from flat rows."""
