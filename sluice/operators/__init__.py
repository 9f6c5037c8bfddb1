"""DataFrame operators: parsing, validation, aggregation, windows and ordered scans."""
