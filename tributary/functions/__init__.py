"""Column expressions: strict JSON typing, time parsing, barcodes and stable ids."""
