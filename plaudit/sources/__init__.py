"""Readers for archived tables, landing directories, training files and topics."""
