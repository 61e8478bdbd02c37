"""Readers and writers of the text layouts the jobs exchange: lines, delimited tables, keyed text."""
