"""Reading the stored tables and raw inputs, decoding workbooks, and writing results."""
