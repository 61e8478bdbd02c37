"""Jobs: each module builds one family of reports from the conversion, retail and text tables."""
