"""Readers for the play log tables and for raw landed files."""
