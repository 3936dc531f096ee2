"""End-to-end loads: extract, encode, land, record."""
