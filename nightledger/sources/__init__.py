"""Readers and writers for landing folders, drop file formats, stored tables and scratch space."""
