"""Persistent snapshot definitions: settings files and saved queries."""
