"""Readers and writers: indicator tables, CSV folders, staged tables and text reports."""
