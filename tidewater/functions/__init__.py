"""Column functions shared by the operators: byte decoding, JSON record
checks, row ids and text normalization."""
