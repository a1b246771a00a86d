"""Sources: file listings, ZIP archives, delimited text, staging loads, workbooks, index pages."""
