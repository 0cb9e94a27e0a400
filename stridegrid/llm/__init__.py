"""Training-data operators: text de-duplication, filters, encoding, search and archives."""
