"""Reading the raw sheets, exporting cleaned tables, publishing them and decoding workbooks."""
