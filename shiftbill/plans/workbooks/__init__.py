"""Jobs that read or write spreadsheets."""
