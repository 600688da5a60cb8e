"""Readers and writers for the warehouse's input and output file formats."""
